WITH s AS (
  SELECT epoch(max(event_time)) - epoch(min(event_time)) AS seconds, count(*) AS n
  FROM silver WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT CASE WHEN seconds IS NULL THEN NULL WHEN seconds = 0 THEN '0' WHEN seconds <= 60 THEN '1-60' WHEN seconds <= 600 THEN '61-600' WHEN seconds <= 1800 THEN '601-1800' WHEN seconds <= 3600 THEN '1801-3600' ELSE '3601+' END AS duration_bucket,
  CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20' WHEN n <= 100 THEN '21-100' WHEN n <= 1000 THEN '101-1000' ELSE '1001+' END AS events_bucket,
  count(*) AS sessions, CAST(sum(n) AS BIGINT) AS events
FROM s GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, 0, count(*) FROM silver WHERE user_session IS NULL HAVING count(*) > 0
