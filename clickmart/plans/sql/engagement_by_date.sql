-- Daily engagement of sessions (DuckDB).
SELECT event_date, count(*) AS sessions, count(*) FILTER (WHERE is_engaged = 1) AS engaged_sessions,
       (count(*) FILTER (WHERE is_engaged = 1)) / count(*) AS engaged_rate,
       avg(max_engagement_time_msec) AS avg_max_engagement_msec,
       count(*) FILTER (WHERE max_engagement_time_msec IS NULL) AS sessions_without_engagement
FROM sessions GROUP BY 1
