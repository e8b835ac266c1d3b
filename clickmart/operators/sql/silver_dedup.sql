SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
  min(ingestion_date) AS ingestion_date, event_date
FROM silver GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, event_date
