-- Events repeating a looked-up parameter key (DuckDB).
SELECT event_date, event_timestamp, user_pseudo_id, event_name, k AS param_key,
       len(list_filter(event_params, lambda p: p.key = k)) AS occurrences
FROM web_events, (SELECT unnest(['ga_session_id', 'ga_session_number', 'engagement_time_msec', 'session_engaged',
                                 'page_location', 'page_title', 'page_referrer', 'item_id', 'item_name']) AS k)
WHERE len(list_filter(event_params, lambda p: p.key = k)) > 1
