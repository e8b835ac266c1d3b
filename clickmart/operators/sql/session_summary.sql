SELECT user_session, min(user_id) AS user_id, min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue,
  count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM silver WHERE user_session IS NOT NULL GROUP BY user_session
