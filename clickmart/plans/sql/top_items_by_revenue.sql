-- Top ten products by revenue, named from the catalog (DuckDB).
WITH p AS (SELECT item_id, sum(item_revenue_in_usd) AS revenue_usd, sum(quantity)::BIGINT AS units,
                  count(DISTINCT transaction_id) AS orders
           FROM items WHERE item_id IS NOT NULL GROUP BY 1 ORDER BY revenue_usd DESC NULLS LAST, item_id LIMIT 10)
SELECT (row_number() OVER (ORDER BY revenue_usd DESC NULLS LAST, item_id))::INTEGER AS rank, p.item_id,
       c.item_name AS catalog_name, revenue_usd, units, orders
FROM p LEFT JOIN item_catalog c USING (item_id)
