-- Every declared check per day on which its table has rows (DuckDB).
WITH checked AS (
  SELECT 'stg_events' AS table_name, ['event_date', 'event_name'] AS columns, strptime(event_date, '%Y%m%d')::DATE AS event_date,
         [event_date IS NULL, event_name IS NULL] AS missing FROM stg
  UNION ALL SELECT 'fct_sessions', ['event_date', 'ga_session_id'], event_date, [event_date IS NULL, ga_session_id IS NULL] FROM sessions
  UNION ALL SELECT 'fct_transactions', ['transaction_id', 'revenue_usd'], event_date, [transaction_id IS NULL, revenue_usd IS NULL] FROM transactions
  UNION ALL SELECT 'fct_items', ['item_name'], event_date, [item_name IS NULL] FROM items
  UNION ALL SELECT 'fct_funnel', ['event_date'], event_date, [event_date IS NULL] FROM funnel
  UNION ALL SELECT 'fct_daily_metrics', ['event_date'], event_date, [event_date IS NULL] FROM daily
),
each_column AS (SELECT table_name, unnest(columns) AS column_name, event_date, unnest(missing) AS missing FROM checked)
SELECT table_name, column_name, 'not_null' AS check_name, event_date, count(*) AS rows_checked,
       count(*) FILTER (WHERE missing) AS failures
FROM each_column GROUP BY ALL
UNION ALL
SELECT 'fct_daily_metrics', 'event_date', 'unique', event_date, count(*), (count(*) > 1)::BIGINT FROM daily GROUP BY event_date
