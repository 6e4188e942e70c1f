-- The twenty most common opening sequences of sessions (DuckDB).
WITH s AS (SELECT event_date, user_pseudo_id, ga_session_id,
                  array_to_string(list(event_name ORDER BY event_timestamp, event_name)[1:3], ' > ') AS path,
                  bool_or(event_name = 'purchase') AS bought
           FROM stg WHERE ga_session_id IS NOT NULL AND event_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT path, count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchase_sessions
FROM s GROUP BY 1 ORDER BY sessions DESC, path LIMIT 20
