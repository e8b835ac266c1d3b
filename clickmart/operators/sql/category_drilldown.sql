WITH prod AS (
  SELECT product_id, category_code AS product_code FROM (
    SELECT product_id, category_code,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, category_code DESC) AS rn
    FROM silver
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND category_code IS NOT NULL)
  WHERE rn = 1
),
placed AS (
  SELECT s.*, p.product_code, string_split(p.product_code, '.')[1] AS category_level_1
  FROM silver s LEFT JOIN prod p ON s.product_id = p.product_id
  WHERE s.product_id IS NOT NULL
),
lv AS (SELECT *, string_split(product_code, '.')[2] AS category_level_2, string_split(product_code, '.')[3] AS category_level_3, string_split(product_code, '.')[4] AS category_level_4 FROM placed)
SELECT CAST(4 - (GROUPING(category_level_1) + GROUPING(category_level_2) + GROUPING(category_level_3) + GROUPING(category_level_4)) AS INTEGER) AS depth,
  category_level_1, category_level_2, category_level_3, category_level_4, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(32,2)) AS revenue
FROM lv GROUP BY ROLLUP (category_level_1, category_level_2, category_level_3, category_level_4)
