-- Session starts and purchases by referring host (DuckDB).
SELECT lower(regexp_replace(regexp_replace(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS referrer_host,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'session_start') AS session_starts,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                           THEN (event_date, user_pseudo_id, ga_session_id) END) AS sessions,
       count(DISTINCT user_pseudo_id) AS visitors
FROM stg WHERE page_referrer IS NOT NULL GROUP BY 1
