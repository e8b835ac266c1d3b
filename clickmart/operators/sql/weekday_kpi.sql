SELECT dayname(event_date) AS weekday, dayofweek(event_date) IN (0, 6) AS is_weekend,
  count(DISTINCT event_date) AS days, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_revenue,
  CAST(count(*) AS DOUBLE) / count(DISTINCT event_date) AS avg_daily_events
FROM silver WHERE event_date IS NOT NULL GROUP BY dayname(event_date), dayofweek(event_date) IN (0, 6)
