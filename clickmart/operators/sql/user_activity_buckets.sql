WITH c AS (SELECT user_id, count(*) AS n FROM silver WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20' WHEN n <= 100 THEN '21-100'
                  WHEN n <= 1000 THEN '101-1000' ELSE '1001+' END AS bucket, n FROM c)
SELECT bucket, count(*) AS users, CAST(sum(n) AS BIGINT) AS events, max(n) AS max_events FROM b GROUP BY bucket
