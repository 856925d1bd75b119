-- Two slopes and two butterflies for each curve and day, with their trailing statistics.
WITH spreads AS (
  SELECT curve_type, date, spread_type, tenor_1, tenor_2, tenor_3,
    round(10000 * CASE spread_type
      WHEN 'CURVE' THEN quotes[tenor_2] - quotes[tenor_1]
      ELSE 2 * quotes[tenor_2] - quotes[tenor_1] - quotes[tenor_3]
    END, 6) AS spread_value
  FROM (
    SELECT curve_type, date, map_from_entries(list((tenor, yield))) AS quotes
    FROM latest_yields GROUP BY ALL
  ), (VALUES
    ('CURVE', '2Y', '10Y', NULL), ('CURVE', '5Y', '30Y', NULL),
    ('BUTTERFLY', '2Y', '5Y', '10Y'), ('BUTTERFLY', '5Y', '10Y', '30Y')
  ) AS shapes(spread_type, tenor_1, tenor_2, tenor_3)
),
framed AS (
  SELECT *, list_reverse(list(spread_value) OVER (
      PARTITION BY curve_type, spread_type, tenor_1 ORDER BY date ROWS 251 PRECEDING
    )) AS past
  FROM spreads WHERE spread_value IS NOT NULL
)
SELECT * EXCLUDE (past),
  CASE WHEN len(past) >= 20 AND list_min(past[:20]) < list_max(past[:20])
    THEN (spread_value - list_avg(past[:20])) / list_stddev_samp(past[:20]) END AS z_score_20d,
  CASE WHEN len(past) >= 60 AND list_min(past[:60]) < list_max(past[:60])
    THEN (spread_value - list_avg(past[:60])) / list_stddev_samp(past[:60]) END AS z_score_60d,
  CASE WHEN len(past) = 252 THEN len([x FOR x IN past IF x <= spread_value]) / 252 END
    AS percentile_1y
FROM framed
UNION ALL BY NAME
SELECT * FROM spreads WHERE spread_value IS NULL
