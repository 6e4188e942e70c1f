-- Weekly retention of browsers by first session week (DuckDB).
WITH w AS (SELECT DISTINCT user_pseudo_id, date_trunc('week', strptime(event_date, '%Y%m%d'))::DATE AS week
           FROM stg WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
     c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM w GROUP BY 1),
     z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INTEGER AS week_offset, z.cohort_size, count(*) AS active,
       count(*) / z.cohort_size AS retention
FROM w JOIN c USING (user_pseudo_id) JOIN z USING (cohort_week) GROUP BY 1, 2, 3
