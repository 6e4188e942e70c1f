-- Visits and orders for every subset of four dimensions, counted anew on each level (DuckDB).
WITH visits AS (
  SELECT grouping(event_date, country, device_category, traffic_medium) AS g, event_date, country, device_category, traffic_medium,
         count(*) AS sessions, count(DISTINCT user_pseudo_id) AS visitors, count(*) FILTER (WHERE has_purchase) AS converting
  FROM sessions GROUP BY CUBE (event_date, country, device_category, traffic_medium)
),
orders AS (
  SELECT grouping(t.event_date, country, device_category, traffic_medium) AS g, t.event_date, country, device_category, traffic_medium,
         count(DISTINCT day_and_id) AS purchases, sum(revenue_usd) AS revenue
  FROM (SELECT *, event_date || ' ' || transaction_id AS day_and_id FROM transactions) t
  GROUP BY CUBE (t.event_date, country, device_category, traffic_medium)
)
SELECT concat_ws(',', CASE WHEN g & 8 = 0 THEN 'event_date' END, CASE WHEN g & 4 = 0 THEN 'country' END,
                 CASE WHEN g & 2 = 0 THEN 'device_category' END, CASE WHEN g & 1 = 0 THEN 'traffic_medium' END) AS level,
       event_date, country, device_category, traffic_medium, coalesce(sessions, 0) AS sessions, coalesce(visitors, 0) AS visitors,
       coalesce(converting, 0) AS converting_sessions, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue_usd
FROM (
  SELECT coalesce(v.g, o.g) AS g, coalesce(v.event_date, o.event_date) AS event_date, coalesce(v.country, o.country) AS country,
         coalesce(v.device_category, o.device_category) AS device_category,
         coalesce(v.traffic_medium, o.traffic_medium) AS traffic_medium, sessions, visitors, converting, purchases, revenue
  FROM visits v FULL JOIN orders o
    ON v.g = o.g AND v.event_date IS NOT DISTINCT FROM o.event_date AND v.country IS NOT DISTINCT FROM o.country
   AND v.device_category IS NOT DISTINCT FROM o.device_category AND v.traffic_medium IS NOT DISTINCT FROM o.traffic_medium
)
