-- Browsers linked through signed-in customers, transitively (DuckDB).
WITH RECURSIVE e AS (
        SELECT DISTINCT user_pseudo_id AS b, user_id AS c FROM (
            SELECT user_pseudo_id, user_id FROM web_events UNION ALL SELECT user_pseudo_id, user_id FROM user_snapshots)
        WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL),
     nodes AS (SELECT DISTINCT user_pseudo_id AS b FROM (
            SELECT user_pseudo_id FROM web_events UNION ALL SELECT user_pseudo_id FROM user_snapshots) WHERE user_pseudo_id IS NOT NULL),
     reach(b, r) AS (SELECT b, b FROM nodes
                     UNION SELECT e2.b, reach.r FROM reach JOIN e e1 ON e1.b = reach.b JOIN e e2 ON e2.c = e1.c),
     lab AS (SELECT b, min(r) AS person_id FROM reach GROUP BY 1)
SELECT b AS user_pseudo_id, person_id,
       (SELECT count(DISTINCT e.c) FROM lab l2 JOIN e ON e.b = l2.b WHERE l2.person_id = lab.person_id) AS linked_customers,
       (SELECT count(*) FROM lab l3 WHERE l3.person_id = lab.person_id) AS component_browsers
FROM lab
