SELECT user_session, count(DISTINCT user_id) AS users, count(*) AS events
FROM silver WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(DISTINCT user_id) >= 2
