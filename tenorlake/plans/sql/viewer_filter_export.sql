-- The exported market rows. CSV cannot tell empty text from null.
SELECT nullif(series_id, '') AS series_id, date, value, nullif(indicator, '') AS indicator,
  asset_class, nullif(maturity, '') AS maturity, nullif(source, '') AS source, _loaded_at
FROM market_data
WHERE asset_class IN ('RATE', 'TREASURY', 'SPREAD', 'FX') AND value BETWEEN 0.5 AND 5
  AND date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND _loaded_at::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-30'
