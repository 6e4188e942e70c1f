-- Purchase events split by the three purchase definitions (DuckDB).
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date,
       count(*) AS purchase_events,
       count(*) FILTER (WHERE ga_session_id IS NULL) AS no_session,
       count(*) FILTER (WHERE transaction_id IS NULL) AS no_transaction_id,
       count(*) FILTER (WHERE transaction_id = '(not set)') AS placeholder_id,
       count(*) FILTER (WHERE revenue_usd IS NULL) AS no_revenue,
       count(*) FILTER (WHERE coalesce(len(items), 0) = 0) AS no_items,
       count(*) FILTER (WHERE ga_session_id IS NOT NULL) AS in_sessions,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND revenue_usd IS NOT NULL) AS in_transactions,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND coalesce(len(items), 0) > 0) AS in_items
FROM stg WHERE event_name = 'purchase' GROUP BY 1
