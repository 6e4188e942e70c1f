-- Crawler-like browsers (DuckDB).
WITH d AS (SELECT user_pseudo_id, event_date, count(*) AS n FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT user_pseudo_id, count(*) AS events, count(DISTINCT event_date) AS active_days,
                  count(*) FILTER (WHERE event_name = 'page_view') / count(*) AS page_view_share,
                  count(*) FILTER (WHERE event_name = 'purchase') AS purchases
           FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT b.user_pseudo_id, events, active_days, (SELECT max(n) FROM d WHERE d.user_pseudo_id = b.user_pseudo_id) AS max_events_per_day,
       page_view_share, purchases
FROM b
WHERE (SELECT max(n) FROM d WHERE d.user_pseudo_id = b.user_pseudo_id) >= 200
   OR (events >= 500 AND page_view_share >= 0.95 AND purchases = 0)
