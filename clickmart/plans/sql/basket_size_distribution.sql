-- Purchase events by number of product lines (DuckDB).
SELECT coalesce(len(items), 0)::INTEGER AS lines, count(*) AS purchase_events,
       coalesce(sum(total_item_quantity), 0)::BIGINT AS units, coalesce(sum(revenue_usd), 0.0) AS revenue_usd
FROM stg WHERE event_name = 'purchase' AND transaction_id IS NOT NULL GROUP BY 1
