-- Views, visitors, sessions and usual title per page address (DuckDB).
WITH pv AS (SELECT *, CASE WHEN regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1) <> ''
                           THEN lower(regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1))
                                || regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 2)
                           ELSE cut END AS page
            FROM (SELECT *, regexp_extract(page_location, '^([^?#]*)', 1) AS cut FROM stg
                  WHERE event_name = 'page_view' AND page_location IS NOT NULL)),
     t AS (SELECT page, arg_min(page_title, (-n, page_title)) AS title FROM (
               SELECT page, page_title, count(*) AS n FROM pv WHERE page_title IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT page, count(*) AS views, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                           THEN (event_date, user_pseudo_id, ga_session_id) END) AS sessions,
       (SELECT title FROM t WHERE t.page = pv.page) AS title
FROM pv GROUP BY page
