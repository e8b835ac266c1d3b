WITH w AS (
  SELECT window_name, observe_start, observe_end, outcome_start, outcome_end,
         coalesce(ref_date, CAST(observe_end - INTERVAL 1 DAY AS DATE)) AS ref
  FROM feature_windows),
obs AS (SELECT w.window_name, w.ref, s.* FROM silver s JOIN w ON s.event_date >= w.observe_start AND s.event_date < w.observe_end),
f AS (SELECT window_name, user_id, count(*) AS total_events, count(DISTINCT user_session) AS total_sessions,
  count(DISTINCT event_date) AS active_days,
  count(*) FILTER (WHERE event_type = 'view') AS total_views,
  count(*) FILTER (WHERE event_type = 'cart') AS total_carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(22,2)) AS total_revenue, CAST(CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((abs(sum(CAST(price * 100 AS HUGEINT))) * 20000 + count(price)) // (2 * NULLIF(count(price), 0))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_price,
  count(DISTINCT category_code) AS distinct_categories, count(DISTINCT brand) AS distinct_brands,
  CAST(date_diff('day', max(event_date), max(ref)) AS INTEGER) AS recency_days,
  CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_session), 0) AS session_avg_events,
  CAST(count(*) FILTER (WHERE dayofweek(event_date) IN (0, 6)) AS DOUBLE) / NULLIF(count(*), 0) AS weekend_ratio,
  CAST(count(*) FILTER (WHERE hour(event_time) BETWEEN 6 AND 11) AS DOUBLE) / NULLIF(count(*), 0) AS morning_ratio,
  CAST(count(DISTINCT category_code) AS DOUBLE) / NULLIF(count(DISTINCT event_date), 0) AS category_diversity
FROM obs GROUP BY window_name, user_id),
outc AS (SELECT w.window_name, s.user_id, max(s.event_type = 'purchase') AS bought
  FROM silver s JOIN w ON s.event_date >= w.outcome_start AND s.event_date < w.outcome_end
  WHERE s.user_id IS NOT NULL GROUP BY w.window_name, s.user_id)
SELECT f.*, CAST(CASE WHEN o.user_id IS NOT NULL THEN 0 ELSE 1 END AS INTEGER) AS churn_label,
       CAST(CASE WHEN coalesce(o.bought, false) THEN 1 ELSE 0 END AS INTEGER) AS propensity_label
FROM f LEFT JOIN outc o ON o.window_name = f.window_name AND o.user_id = f.user_id
