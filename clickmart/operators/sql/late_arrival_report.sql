SELECT ingestion_date, CAST(date_diff('day', event_date, CAST(timezone('UTC', ingestion_date) AS DATE)) AS INTEGER) AS lateness_days, count(*) AS rows
FROM silver GROUP BY ingestion_date, lateness_days
