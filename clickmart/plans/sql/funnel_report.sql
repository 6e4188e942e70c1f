-- Sessions per funnel step, seven rows in order (DuckDB).
SELECT funnel_step, step_order, sessions FROM (
    SELECT 'session_start' AS funnel_step, 1 AS step_order, (SELECT count(*) FILTER (WHERE step_session_start) FROM funnel) AS sessions
    UNION ALL SELECT 'view_item', 2, (SELECT count(*) FILTER (WHERE step_view_item) FROM funnel)
    UNION ALL SELECT 'select_item', 3, (SELECT count(*) FILTER (WHERE step_select_item) FROM funnel)
    UNION ALL SELECT 'add_to_cart', 4, (SELECT count(*) FILTER (WHERE step_add_to_cart) FROM funnel)
    UNION ALL SELECT 'begin_checkout', 5, (SELECT count(*) FILTER (WHERE step_begin_checkout) FROM funnel)
    UNION ALL SELECT 'add_payment_info', 6, (SELECT count(*) FILTER (WHERE step_add_payment_info) FROM funnel)
    UNION ALL SELECT 'purchase', 7, (SELECT count(*) FILTER (WHERE step_purchase) FROM funnel)
)
ORDER BY step_order
