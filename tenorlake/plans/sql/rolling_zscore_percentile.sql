-- Each market value against its last 20, 60 and 252 observations.
SELECT series_id, date, value,
  CASE WHEN len(past) >= 20 AND list_min(past[:20]) < list_max(past[:20])
    THEN (value - list_avg(past[:20])) / list_stddev_samp(past[:20]) END AS z_score_20d,
  CASE WHEN len(past) >= 60 AND list_min(past[:60]) < list_max(past[:60])
    THEN (value - list_avg(past[:60])) / list_stddev_samp(past[:60]) END AS z_score_60d,
  CASE WHEN len(past) = 252 THEN len([x FOR x IN past IF x <= value]) / 252 END AS percentile_1y
FROM (
  SELECT *,
    list_reverse(list(value) OVER (PARTITION BY series_id ORDER BY date ROWS 251 PRECEDING)) AS past
  FROM latest_market
)
