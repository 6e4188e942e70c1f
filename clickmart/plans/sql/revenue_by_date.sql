-- Daily revenue, purchases and average order value (DuckDB).
SELECT event_date, total_revenue_usd, total_purchases, avg_order_value FROM daily ORDER BY event_date
