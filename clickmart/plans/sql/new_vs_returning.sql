-- Daily sessions of new and returning visits (DuckDB).
SELECT event_date,
       CASE WHEN ga_session_number = 1 THEN 'new' WHEN ga_session_number > 1 THEN 'returning' ELSE 'unknown' END AS visitor_type,
       count(*) AS sessions, count(*) FILTER (WHERE is_bounced) AS bounced, count(*) FILTER (WHERE has_purchase) AS converting,
       count(DISTINCT user_pseudo_id) AS visitors
FROM sessions GROUP BY 1, 2
