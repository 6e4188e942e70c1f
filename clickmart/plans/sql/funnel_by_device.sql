-- The seven-step funnel per device category (DuckDB).
WITH j AS (SELECT s.device_category, f.* FROM funnel f LEFT JOIN sessions s
             ON f.event_date = s.event_date AND f.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND f.ga_session_id = s.ga_session_id),
     steps AS (SELECT * FROM (VALUES ('session_start', 1), ('view_item', 2), ('select_item', 3), ('add_to_cart', 4),
                                     ('begin_checkout', 5), ('add_payment_info', 6), ('purchase', 7)) v(funnel_step, step_order)),
     d AS (SELECT device_category,
                  count(*) FILTER (WHERE step_session_start) AS c1, count(*) FILTER (WHERE step_view_item) AS c2,
                  count(*) FILTER (WHERE step_select_item) AS c3, count(*) FILTER (WHERE step_add_to_cart) AS c4,
                  count(*) FILTER (WHERE step_begin_checkout) AS c5, count(*) FILTER (WHERE step_add_payment_info) AS c6,
                  count(*) FILTER (WHERE step_purchase) AS c7 FROM j GROUP BY 1)
SELECT d.device_category, steps.funnel_step, steps.step_order,
       [c1, c2, c3, c4, c5, c6, c7][steps.step_order]::BIGINT AS sessions
FROM d CROSS JOIN steps
