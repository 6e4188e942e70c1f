-- Days straying three deviations from the previous 28 days (DuckDB).
WITH l AS (SELECT event_date, 'total_sessions' AS metric, total_sessions::DOUBLE AS value FROM daily
           UNION ALL SELECT event_date, 'total_revenue_usd', total_revenue_usd FROM daily),
     w AS (SELECT *, avg(value) OVER win AS baseline_mean, stddev_samp(value) OVER win AS baseline_stddev, count(value) OVER win AS n
           FROM l WINDOW win AS (PARTITION BY metric ORDER BY event_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT event_date, metric, value, baseline_mean, baseline_stddev, (value - baseline_mean) / nullif(baseline_stddev, 0) AS z
FROM w WHERE n >= 14 AND abs((value - baseline_mean) / nullif(baseline_stddev, 0)) >= 3
