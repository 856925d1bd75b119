-- Every complete vintage, flagged as current where its validity is open.
SELECT series_id, observation_date, value, realtime_start, realtime_end, 'US' AS country,
  indicator, unit, source, frequency,
  realtime_end IS NOT DISTINCT FROM DATE '9999-12-31' AS is_current, _loaded_at
FROM economic_indicators
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND NOT isnan(value)
