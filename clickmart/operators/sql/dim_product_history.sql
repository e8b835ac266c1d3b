WITH d AS (
  SELECT product_id, event_date, arg_max(category_code, (event_time, category_code)) AS code
  FROM silver WHERE product_id IS NOT NULL AND event_date IS NOT NULL AND category_code IS NOT NULL GROUP BY product_id, event_date),
changes AS (
  SELECT * FROM (SELECT *, lag(code) OVER (PARTITION BY product_id ORDER BY event_date) AS previous FROM d) WHERE previous IS NULL OR previous <> code),
firsts AS (SELECT product_id, min(event_date) AS first_day FROM silver WHERE product_id IS NOT NULL AND event_date IS NOT NULL GROUP BY product_id),
p AS (
  SELECT f.product_id, CASE WHEN previous IS NULL THEN first_day ELSE event_date END AS valid_from, code
  FROM firsts f LEFT JOIN changes c ON f.product_id = c.product_id)
SELECT product_id, valid_from, lead(valid_from) OVER w - 1 AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, code AS category_code,
  string_split(code, '.')[1] AS category_level_1, string_split(code, '.')[2] AS category_level_2, string_split(code, '.')[3] AS category_level_3, string_split(code, '.')[4] AS category_level_4
FROM p WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
