WITH r AS (
  SELECT *, CASE
    WHEN (CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?') THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'event_time'
    WHEN (CASE WHEN regexp_full_match(product_id, '-?\d+') THEN TRY_CAST(product_id AS BIGINT) END) IS NULL THEN 'product_id'
    WHEN (CASE WHEN regexp_full_match(user_id, '-?\d+') THEN TRY_CAST(user_id AS BIGINT) END) IS NULL THEN 'user_id'
    WHEN price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?') AND length(ltrim(split_part(ltrim(price, '-'), '.', 1), '0')) <= 20 AND abs(round(TRY_CAST(price AS DECIMAL(38, 12)), 2)) < 100000000 THEN CAST(round(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) END) IS NULL THEN 'price' END AS reason
  FROM event_rows)
SELECT * FROM r WHERE reason IS NOT NULL
