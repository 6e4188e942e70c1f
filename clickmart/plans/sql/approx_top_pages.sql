-- Most viewed pages per day with their views (exact counts) (DuckDB).
WITH pv AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date,
                   CASE WHEN regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1) <> ''
                        THEN lower(regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 1))
                             || regexp_extract(cut, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)(.*)$', 2)
                        ELSE cut END AS page
            FROM (SELECT *, regexp_extract(page_location, '^([^?#]*)', 1) AS cut FROM stg
                  WHERE event_name = 'page_view' AND page_location IS NOT NULL)),
     c AS (SELECT event_date, page, count(*) AS views FROM pv GROUP BY 1, 2),
     r AS (SELECT *, sum(views) OVER (PARTITION BY event_date) AS total FROM c)
SELECT event_date, page, views, (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, page))::INTEGER AS rank
FROM r WHERE views >= total * 0.005
