-- Purchase revenue delivered inside and outside the four-day refresh window (DuckDB).
WITH r AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS d,
                  (strptime(export_date, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE) AS delay,
                  ecommerce.purchase_revenue_in_usd AS rev
           FROM web_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
             AND ecommerce.purchase_revenue_in_usd IS NOT NULL)
SELECT d AS event_date, count(*) AS purchase_rows, sum(rev) AS revenue_usd, count(*) FILTER (WHERE delay > 3) AS late_rows,
       coalesce(sum(rev) FILTER (WHERE delay > 3), 0.0) AS late_revenue_usd,
       coalesce(sum(rev) FILTER (WHERE delay > 3), 0.0) / nullif(sum(rev), 0) AS late_share, max(delay)::INTEGER AS max_delay_days
FROM r GROUP BY 1
