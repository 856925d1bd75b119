-- Every release since 2020, and again those known in mid-2024.
WITH releases AS (
  SELECT series_id, day AS observation_date, released AS realtime_start, value
  FROM feed WHERE day >= DATE '2020-01-01' AND released IS NOT NULL
)
SELECT 'ALL' AS scan_mode, * FROM releases
UNION ALL
SELECT 'AS_OF', * FROM releases
WHERE observation_date <= DATE '2024-06-30' AND realtime_start <= DATE '2024-06-30'
