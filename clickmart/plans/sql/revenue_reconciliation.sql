-- Orders whose revenue or units disagree with their items (DuckDB).
WITH o AS (SELECT event_date, transaction_id, sum(revenue_usd) AS r, sum(total_item_quantity)::BIGINT AS u FROM transactions GROUP BY 1, 2),
     i AS (SELECT event_date, transaction_id, sum(item_revenue_in_usd) AS r, sum(quantity)::BIGINT AS u FROM items GROUP BY 1, 2),
     j AS (SELECT coalesce(o.event_date, i.event_date) AS event_date, coalesce(o.transaction_id, i.transaction_id) AS transaction_id,
                  o.r AS order_revenue_usd, i.r AS item_revenue_usd, o.u AS order_units, i.u AS item_units,
                  o.transaction_id IS NOT NULL AS has_o, i.transaction_id IS NOT NULL AS has_i
           FROM o FULL OUTER JOIN i ON o.event_date = i.event_date AND o.transaction_id = i.transaction_id)
SELECT event_date, transaction_id, order_revenue_usd, item_revenue_usd, order_units, item_units,
       CASE WHEN NOT has_i THEN 'no_items' WHEN NOT has_o THEN 'no_revenue_row' ELSE 'mismatch' END AS status
FROM j
WHERE NOT has_i OR NOT has_o
   OR coalesce(abs(order_revenue_usd - item_revenue_usd) > 0.005, false)
   OR (order_revenue_usd IS NULL) <> (item_revenue_usd IS NULL)
   OR order_units IS DISTINCT FROM item_units
