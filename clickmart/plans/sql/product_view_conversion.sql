-- Views, carts and purchases per product (DuckDB).
WITH v AS (SELECT param_item_id AS item_id, count(*) FILTER (WHERE event_name = 'view_item') AS views,
                  count(*) FILTER (WHERE event_name = 'add_to_cart') AS carts
           FROM stg WHERE param_item_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart') GROUP BY 1),
     p AS (SELECT item_id, count(DISTINCT transaction_id) AS purchases FROM items WHERE item_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.item_id, p.item_id) AS item_id, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts,
       coalesce(purchases, 0) AS purchases, coalesce(purchases, 0) / nullif(coalesce(views, 0), 0) AS view_to_purchase
FROM v FULL OUTER JOIN p USING (item_id)
