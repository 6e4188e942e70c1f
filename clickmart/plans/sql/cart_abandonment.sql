-- Daily cart and checkout abandonment (DuckDB).
SELECT event_date, count(*) FILTER (WHERE step_add_to_cart) AS carts, count(*) FILTER (WHERE step_begin_checkout) AS checkouts,
       count(*) FILTER (WHERE step_add_to_cart AND NOT step_purchase) AS abandoned_carts,
       count(*) FILTER (WHERE step_begin_checkout AND NOT step_purchase) AS abandoned_checkouts,
       (count(*) FILTER (WHERE step_add_to_cart AND NOT step_purchase)) / nullif(count(*) FILTER (WHERE step_add_to_cart), 0) AS abandonment_rate
FROM funnel GROUP BY 1
