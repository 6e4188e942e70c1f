-- Gross revenue per distinct order, refunds and net revenue per day (DuckDB).
WITH g AS (SELECT event_date, count(*) AS orders, sum(r) AS gross FROM (
               SELECT event_date, transaction_id, max(revenue_usd) AS r FROM transactions
               WHERE transaction_id <> '(not set)' GROUP BY 1, 2) GROUP BY 1),
     f AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, coalesce(sum(ecommerce.refund_value_in_usd), 0.0) AS refunds
           FROM (SELECT DISTINCT * FROM web_events WHERE event_name = 'refund') GROUP BY 1)
SELECT coalesce(g.event_date, f.event_date) AS event_date, coalesce(orders, 0) AS orders,
       coalesce(gross, 0.0) AS gross_revenue_usd, coalesce(refunds, 0.0) AS refunds_usd,
       coalesce(gross, 0.0) - coalesce(refunds, 0.0) AS net_revenue_usd
FROM g FULL OUTER JOIN f USING (event_date)
