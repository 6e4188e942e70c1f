-- Rows in, distinct rows and dropped repeats per event date (DuckDB).
WITH c AS (SELECT event_date, event_name, count(*) AS copies FROM web_events
           GROUP BY event_date, event_timestamp, event_name, event_params, user_id, user_pseudo_id, user_first_touch_timestamp,
                    device, geo, traffic_source, stream_id, platform, ecommerce, items, export_date)
SELECT event_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out, sum(copies - 1)::BIGINT AS duplicates,
       coalesce(sum(copies - 1) FILTER (WHERE event_name = 'purchase'), 0)::BIGINT AS purchases_dropped
FROM c GROUP BY 1
