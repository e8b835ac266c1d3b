WITH loose AS (
  SELECT DISTINCT user_id, event_time FROM silver
  WHERE user_session IS NULL AND user_id IS NOT NULL AND event_time IS NOT NULL),
near AS (
  SELECT l.user_id, l.event_time, s.user_session AS session_id
  FROM loose l JOIN silver s ON s.user_id = l.user_id AND s.user_session IS NOT NULL
    AND abs(epoch(s.event_time) - epoch(l.event_time)) <= 1800
  QUALIFY row_number() OVER (PARTITION BY l.user_id, l.event_time
    ORDER BY abs(epoch(s.event_time) - epoch(l.event_time)), s.event_time, s.user_session) = 1),
remaining AS (
  SELECT user_id, event_time, CAST(epoch(event_time) AS BIGINT) AS second FROM loose ANTI JOIN near USING (user_id, event_time)),
begins AS (
  SELECT *, CASE WHEN second - lag(second) OVER (PARTITION BY user_id ORDER BY second) <= 1800 THEN NULL ELSE second END AS start
  FROM remaining),
found AS (
  SELECT user_id, event_time, session_id, 'nearest' AS session_source FROM near
  UNION ALL
  SELECT user_id, event_time, user_id || '-' || max(start) OVER (PARTITION BY user_id ORDER BY second), 'derived' FROM begins)
SELECT s.*, coalesce(s.user_session, f.session_id) AS session_id,
  CASE WHEN s.user_session IS NOT NULL THEN 'supplied' ELSE f.session_source END AS session_source
FROM silver s LEFT JOIN found f ON s.user_session IS NULL AND s.user_id = f.user_id AND s.event_time = f.event_time
