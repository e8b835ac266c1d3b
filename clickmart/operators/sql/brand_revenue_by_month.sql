SELECT brand, CAST(year(event_date) * 100 + month(event_date) AS INTEGER) AS month_key, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue
FROM silver WHERE event_date IS NOT NULL GROUP BY brand, CAST(year(event_date) * 100 + month(event_date) AS INTEGER)
