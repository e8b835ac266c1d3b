WITH t AS (SELECT * FROM silver WHERE event_time IS NOT NULL),
n AS (SELECT date_diff('day', min(event_date), max(event_date)) + 1 AS days FROM t)
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(count(*) AS DOUBLE) / max(n.days) AS avg_events_per_day
FROM t, n GROUP BY hour(event_time)
