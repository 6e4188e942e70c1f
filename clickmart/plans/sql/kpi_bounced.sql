-- Total bounced sessions over all days (DuckDB).
SELECT sum(bounced_sessions)::BIGINT AS total_bounced_sessions FROM daily
