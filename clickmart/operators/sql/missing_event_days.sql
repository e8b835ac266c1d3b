WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM silver),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM b WHERE lo IS NOT NULL)
SELECT event_date, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key FROM cal WHERE event_date NOT IN (SELECT event_date FROM silver WHERE event_date IS NOT NULL)
