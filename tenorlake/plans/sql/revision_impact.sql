-- The first and latest release of every observation.
SELECT series_id, observation_date, count(*) AS vintage_count, min(realtime_start) AS first_release,
  first(value ORDER BY realtime_start) AS initial_value, max(realtime_start) AS latest_release,
  last(value ORDER BY realtime_start) AS latest_value, latest_value - initial_value AS revision,
  100 * revision / abs(nullif(initial_value, 0)) AS revision_pct,
  (first_release - observation_date)::INT AS release_lag_days
FROM vintages GROUP BY series_id, observation_date
