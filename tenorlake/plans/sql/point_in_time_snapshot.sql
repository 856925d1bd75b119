-- Every observation as known in mid-2023.
SELECT series_id, observation_date, value, realtime_start
FROM vintages WHERE realtime_start <= DATE '2023-06-30'
QUALIFY realtime_start = max(realtime_start) OVER (PARTITION BY series_id, observation_date)
