-- Revenue over distinct purchases across all days, rounded to cents (DuckDB).
SELECT round((sum(total_revenue_usd) / nullif(sum(total_purchases), 0))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
       AS avg_order_value_usd
FROM daily
