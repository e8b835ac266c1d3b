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
g AS (SELECT category_level_1, count(*) FILTER (WHERE event_type = 'view') AS views FROM placed GROUP BY category_level_1)
SELECT category_level_1, views, CAST(views AS DOUBLE) / NULLIF((SELECT sum(views) FROM g), 0) AS view_share FROM g
