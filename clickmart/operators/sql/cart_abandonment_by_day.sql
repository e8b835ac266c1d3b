WITH bought AS (SELECT DISTINCT user_session FROM silver WHERE user_session IS NOT NULL AND event_type = 'purchase'),
c AS (SELECT DISTINCT event_date, user_session FROM silver WHERE user_session IS NOT NULL AND event_date IS NOT NULL AND event_type = 'cart')
SELECT event_date, count(*) AS cart_sessions,
  count(*) FILTER (WHERE user_session NOT IN (SELECT user_session FROM bought)) AS abandoned_sessions,
  CAST(count(*) FILTER (WHERE user_session NOT IN (SELECT user_session FROM bought)) AS DOUBLE) / count(*) AS abandonment_rate
FROM c GROUP BY event_date
