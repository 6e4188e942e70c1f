-- Staged events breaking the staging not-null checks (DuckDB).
SELECT event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id,
       CASE WHEN event_date IS NULL THEN 'event_date' ELSE 'event_name' END AS failed_check
FROM stg
WHERE event_date IS NULL OR event_name IS NULL
