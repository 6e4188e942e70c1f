-- Session facts (DuckDB): the set of event names of each session, then what it contains.
SELECT event_date, user_pseudo_id, ga_session_id, ga_session_number,
       len(list_filter(names, lambda n: n IS NOT NULL)) AS unique_event_types,
       total_events, max_engagement_time_msec,
       list_contains(engaged, '1')::BIGINT AS is_engaged,
       country, device_category, traffic_source, traffic_medium, session_start_ts,
       list_filter(names, lambda n: n <> 'session_start') = [] AS is_bounced,
       list_contains(names, 'purchase') AS has_purchase
FROM (SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date, user_pseudo_id, ga_session_id,
             list(DISTINCT event_name) AS names, list(DISTINCT session_engaged) AS engaged,
             count(*) AS total_events, min(event_timestamp) AS session_start_ts,
             max(COLUMNS(['ga_session_number', 'country', 'device_category', 'traffic_source', 'traffic_medium'])),
             max(engagement_time_msec) AS max_engagement_time_msec
      FROM stg
      WHERE ga_session_id IS NOT NULL
      GROUP BY ALL)
