-- Sessions per funnel step and week with the rate from the step before (DuckDB).
WITH w AS (SELECT date_trunc('week', event_date)::DATE AS week,
                  [count(*) FILTER (WHERE step_session_start), count(*) FILTER (WHERE step_view_item),
                   count(*) FILTER (WHERE step_select_item), count(*) FILTER (WHERE step_add_to_cart),
                   count(*) FILTER (WHERE step_begin_checkout), count(*) FILTER (WHERE step_add_payment_info),
                   count(*) FILTER (WHERE step_purchase)] AS c
           FROM funnel GROUP BY 1),
     steps AS (SELECT * FROM (VALUES ('session_start', 1), ('view_item', 2), ('select_item', 3), ('add_to_cart', 4),
                                     ('begin_checkout', 5), ('add_payment_info', 6), ('purchase', 7)) v(funnel_step, step_order))
SELECT week, funnel_step, step_order, c[step_order]::BIGINT AS sessions,
       CASE WHEN step_order > 1 THEN c[step_order] / nullif(c[step_order - 1], 0) END AS rate_from_previous
FROM w CROSS JOIN steps
