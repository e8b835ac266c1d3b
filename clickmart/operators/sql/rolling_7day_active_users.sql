WITH k AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
a AS (SELECT DISTINCT user_id, event_date FROM k),
bd AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM a),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM bd WHERE lo IS NOT NULL)
SELECT cal.event_date,
  (SELECT count(*) FROM a WHERE a.event_date = cal.event_date) AS daily_users,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.event_date BETWEEN CAST(cal.event_date - INTERVAL 6 DAY AS DATE) AND cal.event_date) AS weekly_users
FROM cal
