-- Per-browser purchase history over orders counted once per day (DuckDB).
WITH k AS (SELECT user_pseudo_id, event_date, transaction_id, max(revenue_usd) AS r FROM transactions
           WHERE user_pseudo_id IS NOT NULL AND transaction_id <> '(not set)' GROUP BY 1, 2, 3)
SELECT user_pseudo_id, count(*) AS orders, sum(r) AS revenue_usd, min(event_date) AS first_purchase_date,
       max(event_date) AS last_purchase_date, sum(r) / count(*) AS avg_order_value
FROM k GROUP BY 1
