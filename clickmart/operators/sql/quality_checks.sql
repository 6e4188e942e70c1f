-- The ten declared checks with their failure counts (DuckDB).
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM (
    SELECT 'stg_events' AS table_name, 'event_date' AS column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM stg WHERE event_date IS NULL) AS failures
    UNION ALL SELECT 'stg_events', 'event_name', 'not_null', (SELECT count(*) FROM stg WHERE event_name IS NULL)
    UNION ALL SELECT 'fct_sessions', 'event_date', 'not_null', (SELECT count(*) FROM sessions WHERE event_date IS NULL)
    UNION ALL SELECT 'fct_sessions', 'ga_session_id', 'not_null', (SELECT count(*) FROM sessions WHERE ga_session_id IS NULL)
    UNION ALL SELECT 'fct_transactions', 'transaction_id', 'not_null', (SELECT count(*) FROM transactions WHERE transaction_id IS NULL)
    UNION ALL SELECT 'fct_transactions', 'revenue_usd', 'not_null', (SELECT count(*) FROM transactions WHERE revenue_usd IS NULL)
    UNION ALL SELECT 'fct_items', 'item_name', 'not_null', (SELECT count(*) FROM items WHERE item_name IS NULL)
    UNION ALL SELECT 'fct_funnel', 'event_date', 'not_null', (SELECT count(*) FROM funnel WHERE event_date IS NULL)
    UNION ALL SELECT 'fct_daily_metrics', 'event_date', 'not_null', (SELECT count(*) FROM daily WHERE event_date IS NULL)
    UNION ALL SELECT 'fct_daily_metrics', 'event_date', 'unique',
           (SELECT count(*) FROM (SELECT event_date FROM daily WHERE event_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
