-- Merge keys occurring on several rows per table and date (DuckDB).
WITH k AS (
    SELECT 'fct_sessions' AS t, event_date, count(*) AS n, bool_or(user_pseudo_id IS NULL OR ga_session_id IS NULL) AS nk
    FROM sessions GROUP BY event_date, user_pseudo_id, ga_session_id
    UNION ALL SELECT 'fct_funnel', event_date, count(*), bool_or(user_pseudo_id IS NULL OR ga_session_id IS NULL)
    FROM funnel GROUP BY event_date, user_pseudo_id, ga_session_id
    UNION ALL SELECT 'fct_transactions', event_date, count(*), bool_or(transaction_id IS NULL)
    FROM transactions GROUP BY event_date, transaction_id
    UNION ALL SELECT 'fct_items', event_date, count(*), bool_or(transaction_id IS NULL OR item_id IS NULL)
    FROM items GROUP BY event_date, transaction_id, item_id
    UNION ALL SELECT 'fct_daily_metrics', event_date, count(*), bool_or(event_date IS NULL) FROM daily GROUP BY event_date)
SELECT t AS table_name, event_date, count(*) FILTER (WHERE n > 1) AS colliding_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS extra_rows, coalesce(sum(n) FILTER (WHERE nk), 0)::BIGINT AS null_key_rows
FROM k GROUP BY 1, 2 HAVING count(*) FILTER (WHERE n > 1) > 0
