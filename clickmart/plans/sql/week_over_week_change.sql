-- Change against the same weekday a week earlier (DuckDB).
SELECT d.event_date, d.event_date - 7 AS prior_date,
       d.total_sessions / nullif(p.total_sessions, 0) - 1 AS sessions_change,
       d.total_revenue_usd / nullif(p.total_revenue_usd, 0) - 1 AS revenue_change
FROM daily d LEFT JOIN daily p ON p.event_date = d.event_date - 7
