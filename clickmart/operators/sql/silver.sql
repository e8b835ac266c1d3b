-- Typed silver rows from bronze event_rows, written independently of the
-- Spark typing code: times by strptime, ids by cast, prices by decimal round.
SELECT
  CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
       THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time,
  event_type,
  CASE WHEN regexp_full_match(product_id, '-?\d+') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
  CASE WHEN regexp_full_match(category_id, '-?\d+') THEN TRY_CAST(category_id AS BIGINT) END AS category_id,
  category_code,
  brand,
  CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?')
        AND length(ltrim(split_part(ltrim(price, '-'), '.', 1), '0')) <= 20
        AND abs(round(TRY_CAST(price AS DECIMAL(38, 12)), 2)) < 100000000
       THEN CAST(round(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) END AS price,
  CASE WHEN regexp_full_match(user_id, '-?\d+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
  user_session,
  ingestion_date,
  CAST(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
       THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date
FROM event_rows
