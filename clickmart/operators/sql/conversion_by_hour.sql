SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate
FROM silver WHERE event_time IS NOT NULL GROUP BY hour(event_time)
