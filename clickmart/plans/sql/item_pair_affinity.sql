-- Products bought together in at least three orders (DuckDB).
WITH b AS (SELECT DISTINCT transaction_id, item_id FROM items
           WHERE transaction_id IS NOT NULL AND transaction_id <> '(not set)' AND item_id IS NOT NULL),
     n AS (SELECT count(DISTINCT transaction_id) AS n FROM b),
     c AS (SELECT item_id, count(*) AS cnt FROM b GROUP BY 1),
     p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS together FROM b x JOIN b y
           ON x.transaction_id = y.transaction_id AND x.item_id < y.item_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT item_a, item_b, together, together / n.n AS support, together / ca.cnt AS confidence_ab,
       together * n.n / (ca.cnt * cb.cnt) AS lift
FROM p, n, c ca, c cb WHERE ca.item_id = item_a AND cb.item_id = item_b
