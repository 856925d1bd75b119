-- The size, date span and value range of every market series and curve point.
SELECT 'CURVE' AS feed, curve_type AS entity, tenor, count(*) AS row_count, min(date) AS first_date,
  max(date) AS last_date, min(100 * yield) FILTER (isfinite(yield)) AS min_value,
  max(100 * yield) FILTER (isfinite(yield)) AS max_value
FROM treasury_yields WHERE curve_type IS NOT NULL AND tenor IS NOT NULL GROUP BY curve_type, tenor
UNION ALL
SELECT 'MARKET', series_id, NULL, count(*), min(date), max(date),
  min(value) FILTER (isfinite(value)), max(value) FILTER (isfinite(value))
FROM market_data WHERE series_id IS NOT NULL GROUP BY series_id
