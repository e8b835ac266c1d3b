WITH t AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
u AS (SELECT user_id, min(event_date) AS first_seen_date, min(event_time) FILTER (WHERE event_type = 'purchase') AS first_purchase_time
  FROM t GROUP BY user_id HAVING count(*) FILTER (WHERE event_type = 'purchase') > 0)
SELECT u.user_id, u.first_seen_date, u.first_purchase_time, CAST(u.first_purchase_time AS DATE) AS first_purchase_date,
  CAST(date_diff('day', u.first_seen_date, CAST(u.first_purchase_time AS DATE)) AS INTEGER) AS days_to_first_purchase,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id AND t.event_time < u.first_purchase_time) AS events_before
FROM u
