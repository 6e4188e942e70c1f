-- Daily members of each audience at 12:00 UTC (DuckDB).
WITH m AS (SELECT user_pseudo_id, unnest(audiences) AS a FROM user_snapshots WHERE user_pseudo_id IS NOT NULL),
     d AS (SELECT unnest(generate_series(DATE '2024-11-01', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS report_date),
     hit AS (SELECT d.report_date, a.id AS audience_id, a.name AS audience_name, user_pseudo_id, coalesce(a.npa, false) AS npa
             FROM d JOIN m ON a.membership_start_timestamp_micros IS NOT NULL
              AND a.membership_start_timestamp_micros <= epoch_us(d.report_date::TIMESTAMP + INTERVAL 12 HOUR)
              AND (a.membership_expiry_timestamp_micros IS NULL
                   OR epoch_us(d.report_date::TIMESTAMP + INTERVAL 12 HOUR) < a.membership_expiry_timestamp_micros))
SELECT report_date, audience_id, audience_name, count(DISTINCT user_pseudo_id) AS members,
       count(DISTINCT user_pseudo_id) FILTER (WHERE npa) AS npa_members
FROM hit GROUP BY 1, 2, 3
