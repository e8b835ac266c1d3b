WITH e AS (
  SELECT *, list_position(['cart', 'remove_from_cart', 'purchase'], event_type) AS place
  FROM silver WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
last_events AS (
  SELECT * FROM e WHERE place > 0
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, place DESC, price DESC NULLS LAST) = 1),
prices AS (
  SELECT product_id, price FROM e WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, price DESC) = 1)
SELECT l.user_id, l.product_id, l.event_time AS carted_at, l.price AS cart_price, p.price AS latest_price
FROM last_events l LEFT JOIN prices p USING (product_id) WHERE l.event_type = 'cart'
