-- Purchased-item facts: one row per product line of a purchase with an order id (DuckDB).
SELECT
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    transaction_id, user_pseudo_id, ga_session_id,
    it.item_id, it.item_name, it.item_category, it.item_brand,
    it.price_in_usd, it.quantity, it.item_revenue_in_usd
FROM (
    SELECT *, unnest(items) AS it
    FROM stg
    WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND len(items) > 0
)
