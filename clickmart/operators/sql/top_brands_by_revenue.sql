SELECT brand, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue, count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM silver WHERE brand IS NOT NULL GROUP BY brand
ORDER BY revenue DESC NULLS LAST, brand ASC LIMIT 10
