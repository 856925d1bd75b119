-- Keys stored more than once, and how many different values they hold.
SELECT table_name, entity, tenor, date, realtime_start, count(*) AS row_count,
  count(DISTINCT value) FILTER (isfinite(value)) AS value_count, value_count > 1 AS is_conflict,
  max(_loaded_at) AS last_loaded_at
FROM (
  SELECT 'market_data' AS table_name, series_id AS entity, NULL AS tenor, date,
    NULL AS realtime_start, value, _loaded_at
  FROM market_data
  UNION ALL
  SELECT 'treasury_yields', curve_type, tenor, date, NULL, yield, _loaded_at
  FROM treasury_yields WHERE tenor IS NOT NULL
  UNION ALL
  SELECT 'economic_indicators', series_id, NULL, observation_date, realtime_start, value, _loaded_at
  FROM economic_indicators WHERE realtime_start IS NOT NULL
)
WHERE entity IS NOT NULL AND date IS NOT NULL
GROUP BY table_name, entity, tenor, date, realtime_start HAVING count(*) > 1
