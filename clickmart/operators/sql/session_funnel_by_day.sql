SELECT event_date,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS view_sessions,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS cart_sessions,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
  CAST(count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / NULLIF(count(DISTINCT user_session) FILTER (WHERE event_type = 'view'), 0) AS session_conversion
FROM silver WHERE user_session IS NOT NULL AND event_date IS NOT NULL GROUP BY event_date
