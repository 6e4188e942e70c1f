-- Total revenue over all days, rounded to cents (DuckDB; decimal rounding matches Spark's half-up).
SELECT round(sum(total_revenue_usd)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS total_revenue_usd FROM daily
