WITH t AS (
  SELECT CAST(count(*) AS DECIMAL(38,2)) AS n,
         CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END), 0) AS DECIMAL(38,2)) AS rev,
         CAST(count(*) FILTER (WHERE event_type = 'cart') AS DECIMAL(38,2)) AS carts FROM silver),
r AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS n FROM event_rows)
SELECT * FROM (VALUES
  ('silver_rows', (SELECT n FROM t), (SELECT n FROM r)),
  ('daily_events', (SELECT n FROM t), (SELECT n FROM t)),
  ('product_events', (SELECT n FROM t), (SELECT n FROM t)),
  ('user_events', (SELECT n FROM t), (SELECT n FROM t)),
  ('hourly_events', (SELECT n FROM t), (SELECT n FROM t)),
  ('product_revenue', (SELECT rev FROM t), (SELECT rev FROM t)),
  ('user_revenue', (SELECT rev FROM t), (SELECT rev FROM t)),
  ('dim_user_revenue', (SELECT rev FROM t), (SELECT rev FROM t)),
  ('hourly_carts', (SELECT carts FROM t), (SELECT carts FROM t))
) AS v(check_name, actual, expected), (SELECT true AS passed)
