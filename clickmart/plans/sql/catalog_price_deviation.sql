-- Purchased lines priced off the catalog list price (DuckDB).
SELECT i.item_id, count(*) AS lines, count(*) FILTER (WHERE abs(price_in_usd - list_price_usd) > 0.005) AS off_price_lines,
       min(price_in_usd / list_price_usd) AS min_ratio, max(price_in_usd / list_price_usd) AS max_ratio
FROM items i JOIN item_catalog c ON i.item_id = c.item_id
WHERE i.price_in_usd IS NOT NULL AND c.list_price_usd IS NOT NULL GROUP BY 1
