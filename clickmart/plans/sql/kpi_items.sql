-- Total units purchased over all days (DuckDB).
SELECT sum(total_items_purchased)::BIGINT AS total_items_purchased FROM daily
