SELECT ingestion_date, count(*) AS rows,
  count(*) FILTER (WHERE event_time IS NOT NULL AND (CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?') THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) IS NULL) AS bad_event_time,
  count(*) FILTER (WHERE product_id IS NOT NULL AND (CASE WHEN regexp_full_match(product_id, '-?\d+') THEN TRY_CAST(product_id AS BIGINT) END) IS NULL) AS bad_product_id,
  count(*) FILTER (WHERE category_id IS NOT NULL AND (CASE WHEN regexp_full_match(category_id, '-?\d+') THEN TRY_CAST(category_id AS BIGINT) END) IS NULL) AS bad_category_id,
  count(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?') AND length(ltrim(split_part(ltrim(price, '-'), '.', 1), '0')) <= 20 AND abs(round(TRY_CAST(price AS DECIMAL(38, 12)), 2)) < 100000000 THEN CAST(round(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) END) IS NULL) AS bad_price,
  count(*) FILTER (WHERE user_id IS NOT NULL AND (CASE WHEN regexp_full_match(user_id, '-?\d+') THEN TRY_CAST(user_id AS BIGINT) END) IS NULL) AS bad_user_id
FROM event_rows GROUP BY ingestion_date
