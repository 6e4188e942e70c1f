-- Periods in which a browser's profile stayed the same, from one snapshot a day.
WITH snaps AS (
  SELECT user_pseudo_id, strptime(last_updated_date, '%Y%m%d')::DATE AS valid_from, user_id,
         geo.country AS country, device.category AS device_category, device.language AS language,
         row_number() OVER (
           PARTITION BY user_pseudo_id, last_updated_date
           ORDER BY occurrence_date DESC, user_info.last_active_timestamp DESC NULLS LAST, user_id DESC NULLS LAST,
                    geo.country DESC NULLS LAST, device.category DESC NULLS LAST, device.language DESC NULLS LAST
         ) AS place
  FROM user_snapshots
),
marked AS (
  SELECT *, lag(valid_from) OVER w IS NULL OR (user_id, country, device_category, language) IS DISTINCT FROM
            (lag(user_id) OVER w, lag(country) OVER w, lag(device_category) OVER w, lag(language) OVER w) AS changed
  FROM snaps WHERE place = 1
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY valid_from)
)
SELECT user_pseudo_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_pseudo_id ORDER BY valid_from) - 1 AS valid_to,
       user_id, country, device_category, language
FROM marked WHERE changed
