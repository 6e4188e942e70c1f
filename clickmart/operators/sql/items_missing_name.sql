-- Purchased-item rows without a product name (DuckDB).
SELECT * FROM items WHERE item_name IS NULL
