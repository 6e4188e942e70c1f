-- Seven-day rolling sums over the daily metrics (DuckDB).
SELECT d.event_date, sum(w.total_sessions)::BIGINT AS sessions_7d, sum(w.total_purchases)::BIGINT AS purchases_7d,
       sum(w.total_revenue_usd) AS revenue_7d, sum(w.total_purchases) / nullif(sum(w.total_sessions), 0) AS conversion_rate_7d,
       count(*)::INTEGER AS days_in_window
FROM daily d JOIN daily w ON w.event_date BETWEEN d.event_date - 6 AND d.event_date GROUP BY 1
