-- Daily, 7-day and 28-day active browsers (DuckDB).
WITH a AS (SELECT DISTINCT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS d FROM web_events WHERE user_pseudo_id IS NOT NULL),
     cal AS (SELECT unnest(generate_series((SELECT strptime(min(event_date), '%Y%m%d') FROM web_events), (SELECT strptime(max(event_date), '%Y%m%d') FROM web_events), INTERVAL 1 DAY))::DATE AS d)
SELECT cal.d AS event_date,
       (SELECT count(*) FROM a WHERE a.d = cal.d) AS dau,
       (SELECT count(DISTINCT user_pseudo_id) FROM a WHERE a.d BETWEEN cal.d - 6 AND cal.d) AS wau,
       (SELECT count(DISTINCT user_pseudo_id) FROM a WHERE a.d BETWEEN cal.d - 27 AND cal.d) AS mau,
       (SELECT count(*) FROM a WHERE a.d = cal.d)
         / nullif((SELECT count(DISTINCT user_pseudo_id) FROM a WHERE a.d BETWEEN cal.d - 27 AND cal.d), 0) AS stickiness
FROM cal
