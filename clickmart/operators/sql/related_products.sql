WITH v AS (SELECT DISTINCT user_session, product_id FROM silver WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions_together FROM v a JOIN v b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(related_rank AS INTEGER) AS related_rank, related_product_id, sessions_together FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, related_product_id) AS related_rank FROM pairs)
WHERE related_rank <= 10
