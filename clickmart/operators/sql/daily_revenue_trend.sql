SELECT event_date, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(32,2)) AS revenue
FROM silver WHERE event_date IS NOT NULL GROUP BY event_date ORDER BY event_date
