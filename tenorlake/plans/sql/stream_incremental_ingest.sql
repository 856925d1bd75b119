-- The rows of each sound fetch that are dated after everything stored or fetched before it.
WITH valid AS (
  SELECT series_id, day AS date, number AS value, indicator, asset_class, maturity, source,
    fetched_at AS _loaded_at
  FROM feed JOIN active_series s USING (series_id)
  WHERE s.feed = 'MARKET'
  QUALIFY NOT bool_or(bad_date) OVER (PARTITION BY series_id, fetched_at)
    AND number IS NOT NULL AND day BETWEEN DATE '1800-01-01' AND DATE '2025-03-31'
),
ahead AS (
  SELECT * FROM valid
  QUALIFY (date <= max(date) OVER (
    PARTITION BY series_id ORDER BY _loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
  )) IS NOT TRUE
)
SELECT * FROM ahead a
WHERE NOT EXISTS (SELECT 1 FROM market_data m WHERE m.series_id = a.series_id AND m.date >= a.date)
