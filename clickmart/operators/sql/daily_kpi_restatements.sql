WITH loads AS (SELECT DISTINCT event_date, ingestion_date FROM silver)
SELECT CAST(strftime(l.event_date, '%Y%m%d') AS INTEGER) AS date_key, l.ingestion_date, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_revenue
FROM loads l JOIN silver s ON l.event_date IS NOT DISTINCT FROM s.event_date AND s.ingestion_date <= l.ingestion_date
GROUP BY l.event_date, l.ingestion_date
