-- Rows per fact table and day after a full rebuild (DuckDB).
SELECT 'fct_sessions' AS table_name, event_date, count(*) AS row_count FROM sessions GROUP BY 2
UNION ALL SELECT 'fct_transactions', event_date, count(*) FROM transactions GROUP BY 2
UNION ALL SELECT 'fct_items', event_date, count(*) FROM items GROUP BY 2
UNION ALL SELECT 'fct_funnel', event_date, count(*) FROM funnel GROUP BY 2
UNION ALL SELECT 'fct_daily_metrics', event_date, count(*) FROM daily GROUP BY 2
