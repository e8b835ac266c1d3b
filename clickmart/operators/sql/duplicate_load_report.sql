SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, count(*) AS copies, count(DISTINCT ingestion_date) AS loads,
  min(ingestion_date) AS first_load, max(ingestion_date) AS last_load
FROM event_rows GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session HAVING count(*) > 1
