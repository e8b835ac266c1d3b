SELECT * FROM silver
WHERE event_date IN (SELECT event_date FROM silver WHERE ingestion_date > TIMESTAMPTZ '2019-12-01 00:00:00+00')
   OR (event_date IS NULL AND EXISTS (SELECT 1 FROM silver WHERE ingestion_date > TIMESTAMPTZ '2019-12-01 00:00:00+00' AND event_date IS NULL))
