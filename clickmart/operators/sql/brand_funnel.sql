SELECT brand, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate
FROM silver GROUP BY brand
