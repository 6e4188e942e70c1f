-- Order ids on more than one transaction row (DuckDB).
SELECT transaction_id, count(*) AS rows, count(DISTINCT event_date) AS dates,
       count(DISTINCT user_pseudo_id) AS users, sum(revenue_usd) AS total_revenue_usd,
       sum(revenue_usd) - max(revenue_usd) AS excess_revenue_usd
FROM transactions GROUP BY 1 HAVING count(*) > 1
