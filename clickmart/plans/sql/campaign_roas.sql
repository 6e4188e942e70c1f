-- Daily ad spend against revenue of paid-campaign visitors (DuckDB).
WITH c AS (SELECT report_date, lower(trim(campaign_name)) AS campaign, coalesce(sum(cost_micros / 1e6), 0.0) AS cost_usd,
                  coalesce(sum(clicks), 0)::BIGINT AS clicks
           FROM (SELECT DISTINCT ON (report_date, campaign_id, network) * FROM ad_costs) GROUP BY 1, 2),
     r AS (SELECT strptime(event_date, '%Y%m%d')::DATE AS report_date, lower(trim(traffic_campaign)) AS campaign,
                  count(DISTINCT transaction_id) AS orders, sum(revenue_usd) AS revenue_usd
           FROM stg WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND revenue_usd IS NOT NULL AND traffic_medium = 'cpc'
           GROUP BY 1, 2)
SELECT CASE WHEN c.report_date IS NOT NULL THEN c.report_date ELSE r.report_date END AS report_date,
       CASE WHEN c.report_date IS NOT NULL THEN c.campaign ELSE r.campaign END AS campaign,
       coalesce(cost_usd, 0.0) AS cost_usd, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders,
       coalesce(r.revenue_usd, 0.0) AS revenue_usd, coalesce(r.revenue_usd, 0.0) / nullif(coalesce(cost_usd, 0.0), 0) AS roas
FROM c FULL OUTER JOIN r ON c.report_date = r.report_date AND c.campaign IS NOT DISTINCT FROM r.campaign
