WITH d AS (
  SELECT product_id, event_date, arg_max(price, (event_time, price)) AS new_price
  FROM silver WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL GROUP BY product_id, event_date)
SELECT product_id, event_date, previous_date, old_price, new_price FROM (
  SELECT *, lag(event_date) OVER w AS previous_date, lag(new_price) OVER w AS old_price FROM d WINDOW w AS (PARTITION BY product_id ORDER BY event_date))
WHERE old_price <> new_price
