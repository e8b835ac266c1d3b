WITH r AS (
  SELECT product_id, category_code,
    row_number() OVER (PARTITION BY product_id ORDER BY event_time ASC, category_code ASC) AS a,
    row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, category_code DESC) AS z
  FROM silver WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND category_code IS NOT NULL)
SELECT product_id, count(DISTINCT category_code) AS codes, max(CASE WHEN a = 1 THEN category_code END) AS first_code,
  max(CASE WHEN z = 1 THEN category_code END) AS latest_code
FROM r GROUP BY product_id HAVING count(DISTINCT category_code) >= 2
