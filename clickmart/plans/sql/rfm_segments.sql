-- Recency, frequency and monetary quintile scores (DuckDB).
WITH k AS (SELECT user_pseudo_id, event_date, transaction_id, max(revenue_usd) AS r FROM transactions
           WHERE user_pseudo_id IS NOT NULL AND transaction_id <> '(not set)' GROUP BY 1, 2, 3),
     c AS (SELECT user_pseudo_id, (DATE '2025-01-31' - max(event_date))::INTEGER AS recency_days, count(*) AS orders, sum(r) AS revenue_usd
           FROM k GROUP BY 1),
     s AS (SELECT *, count(*) OVER () AS n,
                  row_number() OVER (ORDER BY recency_days, user_pseudo_id) - 1 AS ri,
                  row_number() OVER (ORDER BY orders DESC, user_pseudo_id) - 1 AS fi,
                  row_number() OVER (ORDER BY revenue_usd DESC, user_pseudo_id) - 1 AS mi FROM c)
SELECT user_pseudo_id, recency_days, orders, revenue_usd,
       (5 - floor(5 * ri / n))::INTEGER AS r_score, (5 - floor(5 * fi / n))::INTEGER AS f_score, (5 - floor(5 * mi / n))::INTEGER AS m_score,
       (5 - floor(5 * ri / n))::INTEGER::VARCHAR || (5 - floor(5 * fi / n))::INTEGER::VARCHAR || (5 - floor(5 * mi / n))::INTEGER::VARCHAR AS segment
FROM s
