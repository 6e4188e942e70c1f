-- Traffic by hour of day in the shop's zone, UTC-05:00 (DuckDB).
SELECT hour(event_timestamp - INTERVAL 5 HOUR)::INTEGER AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'session_start') AS session_starts,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases, count(DISTINCT user_pseudo_id) AS visitors
FROM stg GROUP BY 1
