-- Purchased products against the catalog (DuckDB).
WITH sold AS (SELECT item_id, coalesce(sum(quantity), 0)::BIGINT AS units FROM items WHERE item_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.item_id, c.item_id) AS item_id,
       CASE WHEN c.item_id IS NULL THEN 'unknown' WHEN s.item_id IS NOT NULL AND NOT c.is_active THEN 'inactive_sold'
            WHEN s.item_id IS NULL AND c.is_active THEN 'never_sold' END AS status,
       coalesce(s.units, 0) AS units
FROM sold s FULL OUTER JOIN item_catalog c USING (item_id)
WHERE (c.item_id IS NULL) OR (s.item_id IS NOT NULL AND NOT c.is_active) OR (s.item_id IS NULL AND c.is_active)
