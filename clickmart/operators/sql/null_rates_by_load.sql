SELECT ingestion_date, column_name, rows, nulls, nulls / rows::DOUBLE AS null_rate
FROM (
  SELECT ingestion_date, count(*) AS rows,
    unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id', 'user_session']) AS column_name,
    unnest([count(*) - count(event_time), count(*) - count(event_type), count(*) - count(product_id), count(*) - count(category_id), count(*) - count(category_code), count(*) - count(brand), count(*) - count(price), count(*) - count(user_id), count(*) - count(user_session)]) AS nulls
  FROM event_rows GROUP BY ingestion_date)
