-- The government yields among the market series.
SELECT date, 'US' AS country, maturity, value AS yield, series_id, indicator, _loaded_at
FROM market_data WHERE asset_class = 'TREASURY' AND NOT isnan(value)
