-- Each market series' landed days, counted by how they relate to the stored table.
WITH delivered AS (
  SELECT series_id, day AS date, arg_max(number, (fetched_at, number)) AS landed
  FROM feed JOIN active_series s USING (series_id)
  WHERE s.feed = 'MARKET' AND NOT corrupt AND day IS NOT NULL AND number IS NOT NULL
  GROUP BY ALL
),
stored AS (
  SELECT series_id, date, true AS is_stored, CASE WHEN isfinite(value) THEN value END AS loaded
  FROM market_data
  QUALIFY row_number() OVER (
    PARTITION BY series_id, date ORDER BY _loaded_at DESC, loaded DESC NULLS LAST
  ) = 1
)
SELECT series_id, count(is_new) AS new_days,
  count(*) - count(is_new) - count(is_stored) AS late_days,
  count(is_stored) FILTER (landed IS DISTINCT FROM loaded) AS corrected_days,
  count(*) FILTER (landed = loaded) AS matching_days
FROM delivered
LEFT JOIN stored USING (series_id, date)
LEFT JOIN (
  SELECT series_id, date, true AS is_new FROM delivered d
  WHERE NOT EXISTS (FROM market_data m WHERE m.series_id = d.series_id AND m.date >= d.date)
) USING (series_id, date)
GROUP BY series_id
