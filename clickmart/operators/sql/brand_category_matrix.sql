WITH c AS (
  SELECT product_id, arg_max(category_code, (event_time, category_code)) AS category_code
  FROM silver WHERE event_time IS NOT NULL AND category_code IS NOT NULL GROUP BY product_id),
b AS (
  SELECT product_id, arg_max(brand, (event_time, brand)) AS brand
  FROM silver WHERE event_time IS NOT NULL AND brand IS NOT NULL GROUP BY product_id)
SELECT b.brand, string_split(c.category_code, '.')[1] AS category_level_1, count(*) FILTER (WHERE event_type = 'view') AS views,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue
FROM silver s LEFT JOIN c ON s.product_id = c.product_id LEFT JOIN b ON s.product_id = b.product_id
WHERE s.product_id IS NOT NULL GROUP BY 1, 2
