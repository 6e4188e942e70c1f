-- From first session to first purchasing session per browser (DuckDB).
WITH s AS (SELECT * FROM sessions WHERE user_pseudo_id IS NOT NULL),
     f AS (SELECT user_pseudo_id, min(session_start_ts) AS first_seen, arg_min(event_date, {'t': session_start_ts, 'd': event_date}) AS first_date,
                  min(session_start_ts) FILTER (WHERE has_purchase) AS first_buy,
                  arg_min(event_date, {'t': session_start_ts, 'd': event_date}) FILTER (WHERE has_purchase) AS buy_date
           FROM s GROUP BY 1)
SELECT f.user_pseudo_id, first_seen, first_buy,
       (SELECT count(*) FROM s WHERE s.user_pseudo_id = f.user_pseudo_id AND s.session_start_ts <= f.first_buy) AS sessions_to_purchase,
       (buy_date - first_date)::INTEGER AS days_to_purchase
FROM f WHERE first_buy IS NOT NULL
