-- Sessions and orders per traffic source and medium (DuckDB).
WITH s AS (SELECT traffic_source, traffic_medium, count(*) AS sessions, count(*) FILTER (WHERE is_bounced) AS b,
                  count(*) FILTER (WHERE has_purchase) AS c FROM sessions GROUP BY 1, 2),
     t AS (SELECT traffic_source, traffic_medium, count(DISTINCT (event_date, transaction_id)) AS p, sum(revenue_usd) AS r
           FROM transactions GROUP BY 1, 2)
SELECT CASE WHEN s.sessions IS NOT NULL THEN s.traffic_source ELSE t.traffic_source END AS traffic_source,
       CASE WHEN s.sessions IS NOT NULL THEN s.traffic_medium ELSE t.traffic_medium END AS traffic_medium,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.b, 0) AS bounced_sessions, coalesce(s.c, 0) AS converting_sessions,
       coalesce(t.p, 0) AS purchases, coalesce(t.r, 0.0) AS revenue_usd,
       coalesce(t.p, 0) / nullif(coalesce(s.sessions, 0), 0) AS conversion_rate
FROM s FULL OUTER JOIN t ON s.traffic_source IS NOT DISTINCT FROM t.traffic_source
                        AND s.traffic_medium IS NOT DISTINCT FROM t.traffic_medium
