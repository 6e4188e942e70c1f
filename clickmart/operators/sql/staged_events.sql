-- Staged events: one flat row per delivered event (DuckDB).
SELECT
    event_date,
    make_timestamp(event_timestamp) AS event_timestamp,
    event_name,
    user_pseudo_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
    coalesce(
        list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value,
        CAST(list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS VARCHAR)
    ) AS session_engaged,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
    list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
    list_filter(event_params, lambda p: p.key = 'item_id')[1].value.string_value AS param_item_id,
    list_filter(event_params, lambda p: p.key = 'item_name')[1].value.string_value AS param_item_name,
    ecommerce.transaction_id AS transaction_id,
    ecommerce.purchase_revenue_in_usd AS revenue_usd,
    ecommerce.total_item_quantity AS total_item_quantity,
    items,
    device.category AS device_category,
    device.operating_system AS operating_system,
    device.web_info.browser AS browser,
    geo.country AS country,
    geo.city AS city,
    traffic_source.source AS traffic_source,
    traffic_source.medium AS traffic_medium,
    traffic_source.name AS traffic_campaign,
    export_date
FROM web_events
