-- Sessions, bounces and purchases by landing page (DuckDB).
WITH s AS (SELECT event_date, user_pseudo_id, ga_session_id,
                  arg_min(page_location, (event_timestamp, page_location)) FILTER (WHERE page_location IS NOT NULL) AS url,
                  list(DISTINCT event_name) AS names
           FROM stg WHERE ga_session_id IS NOT NULL GROUP BY 1, 2, 3),
     c AS (SELECT *, regexp_extract(url, '^([^?#]*)', 1) AS cut FROM s)
SELECT CASE WHEN regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1) <> ''
            THEN lower(regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1))
                 || regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 2)
            ELSE cut END AS landing_path,
       count(*) AS sessions, count(*) FILTER (WHERE list_filter(names, lambda n: n <> 'session_start') = []) AS bounced, count(*) FILTER (WHERE list_contains(names, 'purchase')) AS converting
FROM c GROUP BY 1
