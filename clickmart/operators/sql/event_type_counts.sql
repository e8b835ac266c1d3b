SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, min(event_date) AS first_date,
  max(event_date) AS last_date, coalesce(event_type IN ('view', 'cart', 'purchase'), false) AS recognised
FROM silver GROUP BY event_type
