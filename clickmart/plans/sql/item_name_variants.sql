-- Ids sold under several names and names shared by several ids (DuckDB).
WITH n AS (SELECT item_id, item_name, lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS norm FROM items
           WHERE item_id IS NOT NULL AND item_name IS NOT NULL),
     per AS (SELECT item_id, count(DISTINCT item_name) AS raw_names, count(DISTINCT norm) AS norm_names, count(*) AS rows FROM n GROUP BY 1),
     pairs AS (SELECT DISTINCT a.item_id, b.item_id AS other FROM (SELECT DISTINCT item_id, norm FROM n) a
               JOIN (SELECT DISTINCT item_id, norm FROM n) b ON a.norm = b.norm AND a.item_id <> b.item_id),
     shared AS (SELECT item_id, count(*) AS shared_with FROM pairs GROUP BY 1)
SELECT item_id, raw_names, norm_names, coalesce(shared_with, 0) AS shared_with, rows
FROM per LEFT JOIN shared USING (item_id) WHERE raw_names >= 2 OR coalesce(shared_with, 0) > 0
