WITH k AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
co AS (SELECT user_id, CAST(year(min(event_date)) * 100 + month(min(event_date)) AS INTEGER) AS cohort_month FROM k GROUP BY user_id)
SELECT co.cohort_month, CAST(year(k.event_date) * 100 + month(k.event_date) AS INTEGER) AS month_key, count(DISTINCT k.user_id) AS active_users,
  count(DISTINCT k.user_id) FILTER (WHERE k.event_type = 'purchase') AS buyers, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue
FROM k JOIN co ON k.user_id = co.user_id GROUP BY 1, 2
