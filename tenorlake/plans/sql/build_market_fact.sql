-- Scalar series and curve points in one long table.
SELECT series_id, date, value, 'NATIVE' AS unit, asset_class, maturity, NULL AS curve_type,
  'US' AS country, indicator, source, _loaded_at
FROM market_data WHERE series_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)
UNION ALL
SELECT series_id, date, yield, 'DECIMAL', 'TREASURY', tenor, curve_type, 'US', indicator, source,
  _loaded_at
FROM treasury_yields WHERE series_id IS NOT NULL AND date IS NOT NULL AND isfinite(yield)
