-- Daily conversion rate in percent (DuckDB).
SELECT event_date, round((conversion_rate * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS conversion_rate_pct
FROM daily ORDER BY event_date
