-- Monthly units and revenue per brand with revenue rank (DuckDB).
WITH b AS (SELECT date_trunc('month', event_date)::DATE AS month, item_brand,
                  coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(item_revenue_in_usd), 0.0) AS revenue_usd
           FROM items GROUP BY 1, 2)
SELECT month, item_brand, units, revenue_usd, (rank() OVER (PARTITION BY month ORDER BY revenue_usd DESC))::INTEGER AS revenue_rank FROM b
