SELECT user_id, count(*) AS total_events, count(DISTINCT event_date) AS active_days, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_spent, max(event_date) AS last_event_date,
  CAST(date_diff('day', max(event_date), (SELECT max(event_date) FROM silver)) AS INTEGER) AS recency_days
FROM silver GROUP BY user_id
