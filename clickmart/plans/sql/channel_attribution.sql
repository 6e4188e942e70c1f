-- First-touch, last-touch and linear credit of orders to channels (DuckDB).
WITH ch AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id,
                   list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
                   max({'source': list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value,
                        'medium': list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value}) AS pair
            FROM web_events
            WHERE event_name = 'session_start'
              AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
              AND (list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value IS NOT NULL
                   OR list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value IS NOT NULL)
            GROUP BY 1, 2, 3),
     s AS (SELECT s.event_date, s.user_pseudo_id, s.ga_session_id, s.session_start_ts,
                  coalesce(ch.pair.source, '(none)') AS source, coalesce(ch.pair.medium, '(none)') AS medium
           FROM sessions s LEFT JOIN ch ON s.event_date = ch.event_date AND s.user_pseudo_id IS NOT DISTINCT FROM ch.user_pseudo_id
                                       AND s.ga_session_id = ch.ga_session_id),
     o AS (SELECT event_date, transaction_id, arg_max({'u': user_pseudo_id, 's': ga_session_id, 'r': revenue_usd}, revenue_usd) AS x
           FROM transactions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND transaction_id <> '(not set)'
           GROUP BY 1, 2),
     os AS (SELECT o.event_date, o.transaction_id, x.u AS u, x.r AS revenue, s.session_start_ts AS start
            FROM o JOIN s ON s.event_date = o.event_date AND s.user_pseudo_id = x.u AND s.ga_session_id = x.s),
     path AS (SELECT os.*, p.session_start_ts AS ps, p.event_date AS pd, p.ga_session_id AS pid, p.source, p.medium
              FROM os JOIN s p ON p.user_pseudo_id = os.u AND p.session_start_ts <= os.start
                               AND p.session_start_ts >= os.start - INTERVAL 30 DAY),
     per AS (SELECT event_date, transaction_id, any_value(revenue) AS revenue, count(*) AS n,
                    arg_min({'source': source, 'medium': medium}, {'a': ps, 'b': pd, 'c': pid}) AS f,
                    arg_max({'source': source, 'medium': medium}, {'a': ps, 'b': pd, 'c': pid}) AS l
             FROM path GROUP BY 1, 2),
     ft AS (SELECT f.source AS source, f.medium AS medium, sum(revenue) AS v FROM per GROUP BY 1, 2),
     lt AS (SELECT l.source AS source, l.medium AS medium, sum(revenue) AS v FROM per GROUP BY 1, 2),
     li AS (SELECT source, medium, sum(path.revenue / per.n) AS v FROM path JOIN per USING (event_date, transaction_id) GROUP BY 1, 2)
SELECT source, medium, coalesce(ft.v, 0.0) AS first_touch_usd, coalesce(lt.v, 0.0) AS last_touch_usd, coalesce(li.v, 0.0) AS linear_usd
FROM ft FULL OUTER JOIN lt USING (source, medium) FULL OUTER JOIN li USING (source, medium)
