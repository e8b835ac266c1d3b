WITH k AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
wk AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM k),
co AS (SELECT user_id, min(week) AS cohort_week FROM wk GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY cohort_week),
act AS (SELECT co.cohort_week, CAST(date_diff('day', co.cohort_week, wk.week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
  FROM wk JOIN co ON wk.user_id = co.user_id GROUP BY 1, 2)
SELECT act.cohort_week, act.week_offset, sz.cohort_size, act.active_users, CAST(act.active_users AS DOUBLE) / sz.cohort_size AS retention
FROM act JOIN sz ON act.cohort_week = sz.cohort_week
