SELECT user_id, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT event_date) AS active_days
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY revenue DESC NULLS LAST, user_id ASC LIMIT 100
