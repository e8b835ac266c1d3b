WITH b AS (
  SELECT user_id, CAST(date_diff('day', max(event_date), (SELECT max(event_date) FROM silver)) AS INTEGER) AS recency_days,
         count(*) AS purchases, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS total_spent
  FROM silver WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS monetary_score
FROM b
