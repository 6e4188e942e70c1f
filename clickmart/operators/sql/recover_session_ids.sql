-- Events without a session id, with the id found for them: their own as text, else the nearest event's.
WITH lost AS (
  SELECT row_number() OVER () AS n, event_date, event_timestamp, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.string_value AS sent
  FROM web_events
  WHERE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL
),
known AS (
  SELECT user_pseudo_id, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS id
  FROM web_events
),
near AS (
  SELECT l.n,
         max_by(k.id, (k.event_timestamp, k.id)) FILTER (WHERE k.event_timestamp <= l.event_timestamp) AS earlier,
         max_by(k.id, (-k.event_timestamp, k.id)) FILTER (WHERE k.event_timestamp > l.event_timestamp) AS later
  FROM lost l JOIN known k
    ON k.user_pseudo_id = l.user_pseudo_id AND k.id IS NOT NULL
   AND k.event_timestamp BETWEEN l.event_timestamp - 1800000000 AND l.event_timestamp + 1800000000
  GROUP BY l.n
)
SELECT event_date, make_timestamp(event_timestamp) AS event_timestamp, user_pseudo_id, event_name,
       CASE WHEN regexp_full_match(sent, '[0-9]{1,18}') THEN CAST(sent AS BIGINT) ELSE coalesce(earlier, later) END
         AS recovered_session_id,
       CASE WHEN regexp_full_match(sent, '[0-9]{1,18}') THEN 'text' WHEN earlier IS NOT NULL THEN 'before'
            WHEN later IS NOT NULL THEN 'after' ELSE 'none' END AS method
FROM lost LEFT JOIN near USING (n)
