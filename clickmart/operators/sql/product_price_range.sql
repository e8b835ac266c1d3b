SELECT product_id, min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(CAST(sign(sum(CAST(CASE WHEN event_type = 'purchase' THEN price END * 100 AS HUGEINT))) * ((abs(sum(CAST(CASE WHEN event_type = 'purchase' THEN price END * 100 AS HUGEINT))) * 20000 + count(CASE WHEN event_type = 'purchase' THEN price END)) // (2 * NULLIF(count(CASE WHEN event_type = 'purchase' THEN price END), 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_purchase_price
FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
