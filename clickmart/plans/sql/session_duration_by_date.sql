-- Session length per day (DuckDB).
WITH s AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS d, user_pseudo_id, ga_session_id, count(*) AS n,
                  (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS duration_s
           FROM stg WHERE ga_session_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT d AS event_date, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS single_event_sessions,
       avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s
FROM s GROUP BY 1
