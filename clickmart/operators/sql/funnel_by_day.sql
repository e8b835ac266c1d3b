WITH g AS (SELECT event_date, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM silver GROUP BY event_date)
SELECT event_date, views, carts, purchases, CAST(carts AS DOUBLE) / NULLIF(views, 0) AS cart_rate, CAST(purchases AS DOUBLE) / NULLIF(carts, 0) AS purchase_rate, CAST(purchases AS DOUBLE) / NULLIF(views, 0) AS conversion_rate FROM g
