-- Daily sessions and bounced sessions (DuckDB).
SELECT event_date, total_sessions AS total_visits, bounced_sessions FROM daily ORDER BY event_date
