-- Visits split across dates by the session table (DuckDB).
SELECT user_pseudo_id, ga_session_id, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS dates,
       sum(total_events)::BIGINT AS total_events, arg_min(is_bounced, event_date) AS first_part_bounced,
       coalesce(bool_or(has_purchase) FILTER (WHERE event_date <> first_date_w), false) AS purchase_after_midnight
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_pseudo_id, ga_session_id) AS first_date_w
      FROM sessions WHERE user_pseudo_id IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2
