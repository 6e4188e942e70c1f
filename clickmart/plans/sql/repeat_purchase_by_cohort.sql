-- Repeat buyers by month of first purchase (DuckDB).
WITH k AS (SELECT user_pseudo_id, event_date, transaction_id FROM transactions
           WHERE user_pseudo_id IS NOT NULL AND transaction_id <> '(not set)' GROUP BY 1, 2, 3),
     o AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_date, transaction_id) AS rn FROM k),
     b AS (SELECT user_pseudo_id, min(event_date) AS first_date, max(event_date) FILTER (WHERE rn = 2) AS second_date,
                  count(*) AS n FROM o GROUP BY 1)
SELECT date_trunc('month', first_date)::DATE AS first_month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate,
       quantile_disc(second_date - first_date, 0.5) FILTER (WHERE n >= 2)::INTEGER AS median_days_to_second
FROM b GROUP BY 1
