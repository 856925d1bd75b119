-- Each first release against the figure for a year earlier, as that stood on the day.
SELECT *, 100 * (value - base_value) / abs(nullif(base_value, 0)) AS growth_pct
FROM (
  SELECT series_id, observation_date, realtime_start AS release_date, value, (
      SELECT arg_max(b.value, b.realtime_start) FROM vintages b
      WHERE b.series_id = v.series_id AND b.realtime_start <= v.realtime_start
        AND b.observation_date = (v.observation_date - INTERVAL 12 MONTH)::DATE
    ) AS base_value
  FROM vintages v
  QUALIFY realtime_start = min(realtime_start) OVER (PARTITION BY series_id, observation_date)
)
