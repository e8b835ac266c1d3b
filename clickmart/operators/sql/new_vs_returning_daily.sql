WITH k AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
fs AS (SELECT user_id, min(event_date) AS first_seen FROM k GROUP BY user_id),
a AS (SELECT DISTINCT user_id, event_date FROM k)
SELECT a.event_date, count(*) AS active_users, count(*) FILTER (WHERE a.event_date = fs.first_seen) AS new_users,
  count(*) FILTER (WHERE a.event_date <> fs.first_seen) AS returning_users
FROM a JOIN fs ON a.user_id = fs.user_id GROUP BY a.event_date
