-- Transaction facts: purchase events with an order id and revenue (DuckDB).
SELECT
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    transaction_id, user_pseudo_id, ga_session_id, revenue_usd, total_item_quantity,
    country, device_category, traffic_source, traffic_medium
FROM stg
WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND revenue_usd IS NOT NULL
