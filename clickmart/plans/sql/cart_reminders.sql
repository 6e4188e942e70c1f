-- Products a browser put in its cart after it last bought them, if it ever did.
WITH carts AS (
  SELECT user_pseudo_id, param_item_id AS item_id, max(event_timestamp) AS added_at
  FROM stg WHERE event_name = 'add_to_cart' GROUP BY 1, 2
),
buys AS (
  SELECT user_pseudo_id, event_timestamp, unnest(items).item_id AS item_id FROM stg WHERE event_name = 'purchase'
)
SELECT user_pseudo_id, item_id, added_at, item_name, list_price_usd
FROM carts c JOIN item_catalog USING (item_id)
WHERE is_active AND user_pseudo_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM buys b WHERE b.user_pseudo_id = c.user_pseudo_id AND b.item_id = c.item_id AND b.event_timestamp >= c.added_at
)
