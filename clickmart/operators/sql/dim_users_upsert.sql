SELECT user_id, min(event_date) AS first_seen_date, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_lifetime_revenue
FROM silver
WHERE user_id IN (SELECT user_id FROM silver WHERE ingestion_date > TIMESTAMPTZ '2019-12-01 00:00:00+00')
   OR (user_id IS NULL AND EXISTS (SELECT 1 FROM silver WHERE ingestion_date > TIMESTAMPTZ '2019-12-01 00:00:00+00' AND user_id IS NULL))
GROUP BY user_id
