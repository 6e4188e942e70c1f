-- Top ten product names by units (DuckDB).
SELECT item_name,
       sum(quantity)::BIGINT AS total_quantity_purchased,
       sum(item_revenue_in_usd) AS total_item_revenue_usd,
       count(DISTINCT transaction_id) AS purchase_count
FROM items
WHERE item_name IS NOT NULL
GROUP BY item_name
ORDER BY total_quantity_purchased DESC NULLS LAST, item_name
LIMIT 10
