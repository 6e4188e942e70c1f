-- Events per event date and delivery delay (DuckDB).
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date,
       (strptime(export_date, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE)::INTEGER AS delay_days,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
       (strptime(export_date, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE) > 3 AS outside_window
FROM web_events GROUP BY 1, 2, 5
