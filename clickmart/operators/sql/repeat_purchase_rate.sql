WITH k AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
pu AS (SELECT user_id, CAST(year(event_date) * 100 + month(event_date) AS INTEGER) AS month_key, count(DISTINCT event_date) AS days FROM k WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT month_key, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM pu GROUP BY month_key
