SELECT user_id, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS total_events, count(DISTINCT user_session) AS sessions, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases, CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS revenue
FROM silver GROUP BY user_id, event_date
