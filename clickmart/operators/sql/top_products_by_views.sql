SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY views DESC, product_id ASC LIMIT 10
