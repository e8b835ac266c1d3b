WITH c AS (
  SELECT product_id, arg_max(category_code, (event_time, category_code)) AS category_code
  FROM silver WHERE event_time IS NOT NULL AND category_code IS NOT NULL GROUP BY product_id),
b AS (
  SELECT product_id, arg_max(brand, (event_time, brand)) AS brand
  FROM silver WHERE event_time IS NOT NULL AND brand IS NOT NULL GROUP BY product_id)
SELECT event_date, string_split(c.category_code, '.')[1] AS category_level_1, count(DISTINCT user_id) AS active_users
FROM silver s LEFT JOIN c ON s.product_id = c.product_id
WHERE s.product_id IS NOT NULL GROUP BY 1, 2
