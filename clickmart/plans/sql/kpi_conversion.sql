-- Overall conversion in percent, a ratio of sums (DuckDB).
SELECT round((sum(total_purchases) / nullif(sum(total_sessions), 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
       AS conversion_rate_pct
FROM daily
