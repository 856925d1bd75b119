-- The newest landed release of every observation, and the day of its first.
SELECT series_id, day AS observation_date, released AS realtime_start, number AS value, fetched_at,
  min(released) OVER (PARTITION BY series_id, day) AS first_release
FROM feed WHERE day IS NOT NULL AND released IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY series_id, day ORDER BY released DESC, fetched_at DESC, number DESC
) = 1
