-- Daily metrics from sessions and transactions (DuckDB).
SELECT
    s.event_date,
    s.total_sessions,
    s.bounced_sessions,
    s.converting_sessions,
    s.bounced_sessions / s.total_sessions AS bounce_rate,
    coalesce(r.total_purchases, 0)::BIGINT AS total_purchases,
    coalesce(r.total_revenue_usd, 0.0) AS total_revenue_usd,
    coalesce(r.total_items_purchased, 0)::BIGINT AS total_items_purchased,
    r.total_purchases / s.total_sessions AS conversion_rate,
    r.total_revenue_usd / nullif(r.total_purchases, 0) AS avg_order_value
FROM (
    SELECT event_date, count(*) AS total_sessions,
           count(*) FILTER (WHERE is_bounced) AS bounced_sessions,
           count(*) FILTER (WHERE has_purchase) AS converting_sessions
    FROM sessions GROUP BY 1
) s
LEFT JOIN (
    SELECT event_date, count(DISTINCT transaction_id) AS total_purchases,
           sum(revenue_usd) AS total_revenue_usd,
           sum(total_item_quantity)::BIGINT AS total_items_purchased
    FROM transactions GROUP BY 1
) r USING (event_date)
