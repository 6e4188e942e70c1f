-- Stored rows of the order with the greatest id among purchases (DuckDB).
WITH wanted AS (
  SELECT max(transaction_id) AS id FROM stg WHERE event_name = 'purchase' AND transaction_id <> '(not set)'
)
SELECT 'fct_transactions' AS table_name, event_date, user_pseudo_id, NULL::VARCHAR AS item_id, NULL::VARCHAR AS item_name,
       total_item_quantity AS quantity, revenue_usd AS amount_usd
FROM transactions WHERE transaction_id = (SELECT id FROM wanted)
UNION ALL
SELECT 'fct_items', event_date, user_pseudo_id, item_id, item_name, quantity, item_revenue_in_usd
FROM items WHERE transaction_id = (SELECT id FROM wanted)
