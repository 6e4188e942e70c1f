-- Daily sessions by device category (DuckDB).
SELECT event_date, device_category, count(*) AS sessions, count(*) FILTER (WHERE is_bounced) AS bounced,
       count(*) FILTER (WHERE has_purchase) AS converting, (count(*) FILTER (WHERE is_bounced)) / count(*) AS bounce_rate
FROM sessions GROUP BY 1, 2
