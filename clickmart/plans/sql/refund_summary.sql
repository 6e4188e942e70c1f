-- Daily refunds and days since the purchase (DuckDB).
WITH r AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, ecommerce.transaction_id AS tid,
                  ecommerce.refund_value_in_usd AS v
           FROM web_events WHERE event_name = 'refund' AND ecommerce.transaction_id IS NOT NULL),
     f AS (SELECT transaction_id AS tid, min(event_date) AS bought FROM transactions GROUP BY 1)
SELECT r.event_date, count(*) AS refunds, coalesce(sum(v), 0.0) AS refunded_usd,
       count(*) FILTER (WHERE f.bought IS NOT NULL) AS matched, avg(r.event_date - f.bought) AS mean_days_after_purchase
FROM r LEFT JOIN f USING (tid) GROUP BY 1
