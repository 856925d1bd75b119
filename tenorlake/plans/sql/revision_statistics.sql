-- How many observations of each series have more than one release.
SELECT series_id, sum(copies)::BIGINT AS row_count, count(*) AS date_count,
  count(*) FILTER (releases > 1) AS revised_count, 100 * revised_count / date_count AS revised_pct,
  row_count / date_count AS avg_vintages
FROM (
  SELECT series_id, count(*) AS copies, count(DISTINCT realtime_start) AS releases
  FROM economic_indicators
  WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND isfinite(value)
  GROUP BY series_id, observation_date
)
GROUP BY series_id
