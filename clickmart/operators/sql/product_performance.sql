WITH c AS (
  SELECT product_id, category_code FROM (
    SELECT product_id, category_code, row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, category_code DESC) AS rn
    FROM silver WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND category_code IS NOT NULL) WHERE rn = 1),
br AS (
  SELECT product_id, brand FROM (
    SELECT product_id, brand, row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, brand DESC) AS rn
    FROM silver WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND brand IS NOT NULL) WHERE rn = 1),
m AS (SELECT product_id, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS unique_buyers
  FROM silver WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT m.product_id, c.category_code, string_split(c.category_code, '.')[1] AS category_level_1, br.brand, m.total_events, m.views, m.carts,
  m.purchases, m.revenue, m.unique_buyers, CAST(m.purchases AS DOUBLE) / NULLIF(m.views, 0) AS conversion_rate
FROM m LEFT JOIN c ON m.product_id = c.product_id LEFT JOIN br ON m.product_id = br.product_id
