-- Strict funnel by event time (DuckDB).
WITH e AS (SELECT event_date, user_pseudo_id AS u, ga_session_id AS s, event_name AS n, event_timestamp AS t
           FROM stg WHERE ga_session_id IS NOT NULL),
     r1 AS (SELECT event_date, u, s, min(t) AS t FROM e WHERE n = 'session_start' GROUP BY 1, 2, 3),
     r2 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r1 ON e.event_date = r1.event_date AND e.u IS NOT DISTINCT FROM r1.u AND e.s = r1.s WHERE e.n = 'view_item' AND e.t >= r1.t GROUP BY 1, 2, 3),
     r3 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r2 ON e.event_date = r2.event_date AND e.u IS NOT DISTINCT FROM r2.u AND e.s = r2.s WHERE e.n = 'select_item' AND e.t >= r2.t GROUP BY 1, 2, 3),
     r4 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r3 ON e.event_date = r3.event_date AND e.u IS NOT DISTINCT FROM r3.u AND e.s = r3.s WHERE e.n = 'add_to_cart' AND e.t >= r3.t GROUP BY 1, 2, 3),
     r5 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r4 ON e.event_date = r4.event_date AND e.u IS NOT DISTINCT FROM r4.u AND e.s = r4.s WHERE e.n = 'begin_checkout' AND e.t >= r4.t GROUP BY 1, 2, 3),
     r6 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r5 ON e.event_date = r5.event_date AND e.u IS NOT DISTINCT FROM r5.u AND e.s = r5.s WHERE e.n = 'add_payment_info' AND e.t >= r5.t GROUP BY 1, 2, 3),
     r7 AS (SELECT e.event_date, e.u, e.s, min(e.t) AS t FROM e JOIN r6 ON e.event_date = r6.event_date AND e.u IS NOT DISTINCT FROM r6.u AND e.s = r6.s WHERE e.n = 'purchase' AND e.t >= r6.t GROUP BY 1, 2, 3),
     c AS (SELECT 'session_start' AS funnel_step, 1 AS step_order, (SELECT count(*) FROM r1) AS sessions
           UNION ALL SELECT 'view_item', 2, (SELECT count(*) FROM r2) UNION ALL SELECT 'select_item', 3, (SELECT count(*) FROM r3)
           UNION ALL SELECT 'add_to_cart', 4, (SELECT count(*) FROM r4) UNION ALL SELECT 'begin_checkout', 5, (SELECT count(*) FROM r5)
           UNION ALL SELECT 'add_payment_info', 6, (SELECT count(*) FROM r6) UNION ALL SELECT 'purchase', 7, (SELECT count(*) FROM r7))
SELECT funnel_step, step_order, sessions, sessions / nullif((SELECT count(*) FROM r1), 0) AS step_rate FROM c ORDER BY step_order
