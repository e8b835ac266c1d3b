SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
  count(DISTINCT user_session) AS total_sessions, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_revenue, CAST(CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((abs(sum(CAST(price * 100 AS HUGEINT))) * 20000 + count(price)) // (2 * NULLIF(count(price), 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_price,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'view'), 0) AS conversion_rate, count(*) FILTER (WHERE event_type = 'cart') AS carts
FROM silver GROUP BY event_date
