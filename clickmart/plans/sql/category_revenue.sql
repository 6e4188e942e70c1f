-- Units, revenue and orders per product category (DuckDB).
SELECT item_category, sum(quantity)::BIGINT AS units, sum(item_revenue_in_usd) AS revenue_usd,
       count(DISTINCT transaction_id) AS orders, count(DISTINCT item_id) AS distinct_items
FROM items GROUP BY 1
