-- One row per order id, with refunds set against the largest revenue reported for it.
WITH bought AS (
  SELECT transaction_id, count(*) AS purchase_rows, min(event_date) AS purchase_date, max(revenue_usd) AS gross
  FROM transactions WHERE transaction_id <> '(not set)' GROUP BY 1
),
refund_rows AS (SELECT DISTINCT * EXCLUDE (export_date) FROM web_events WHERE event_name = 'refund'),
returned AS (
  SELECT ecommerce.transaction_id AS transaction_id, sum(ecommerce.refund_value_in_usd) AS refunded,
         max(strptime(event_date, '%Y%m%d')::DATE) AS last_refund_date
  FROM refund_rows WHERE ecommerce.transaction_id <> '(not set)' GROUP BY 1
),
both_sides AS (
  SELECT transaction_id, coalesce(purchase_rows, 0) AS purchase_rows, purchase_date, coalesce(gross, 0) AS gross_usd,
         coalesce(refunded, 0) AS refunded_usd, last_refund_date
  FROM bought FULL JOIN returned USING (transaction_id)
)
SELECT *, gross_usd - refunded_usd AS net_usd,
       CASE WHEN purchase_rows = 0 THEN 'no_purchase' WHEN last_refund_date IS NULL THEN 'paid'
            WHEN gross_usd - refunded_usd < 0.005 THEN 'refunded' ELSE 'part_refunded' END AS status
FROM both_sides
