-- Orders, revenue and units by country with revenue share (DuckDB).
WITH c AS (SELECT country, count(DISTINCT (event_date, transaction_id)) AS orders, sum(revenue_usd) AS revenue_usd,
                  coalesce(sum(total_item_quantity), 0)::BIGINT AS units FROM transactions GROUP BY 1)
SELECT country, orders, revenue_usd, units, revenue_usd / nullif(sum(revenue_usd) OVER (), 0) AS revenue_share FROM c
