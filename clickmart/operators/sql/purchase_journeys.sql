WITH e AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
p AS (
  SELECT *, lag(purchase_time) OVER (PARTITION BY user_id, product_id ORDER BY purchase_time) AS previous
  FROM (SELECT DISTINCT user_id, product_id, event_time AS purchase_time FROM e WHERE event_type = 'purchase'))
SELECT p.user_id, p.product_id, purchase_time,
       min(event_time) FILTER (WHERE event_type = 'view') AS first_view_time,
       max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart_time,
       count(DISTINCT event_time) FILTER (WHERE event_type = 'view') AS views,
       count(DISTINCT user_session) AS sessions,
       date_diff('second', min(event_time) FILTER (WHERE event_type = 'view'), purchase_time) AS seconds_to_purchase
FROM p JOIN e ON e.user_id = p.user_id AND e.product_id = p.product_id
  AND e.event_time <= purchase_time AND (previous IS NULL OR e.event_time > previous)
GROUP BY p.user_id, p.product_id, purchase_time
