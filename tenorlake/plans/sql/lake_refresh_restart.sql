-- The size of the raw tables and two models after one complete periodic run.
WITH market AS (FROM market_data UNION ALL FROM new_market_rows),
economic AS (FROM economic_indicators UNION ALL FROM new_economic_rows),
yields AS (FROM treasury_yields UNION ALL FROM new_curve_rows)
SELECT 'market_data' AS table_name, count(*) AS row_count,
  count(DISTINCT series_id) AS series_count, max(date) AS last_date
FROM market
UNION ALL
SELECT 'treasury_yields', count(*), count(DISTINCT series_id), max(date) FROM yields
UNION ALL
SELECT 'economic_indicators', count(*), count(DISTINCT series_id), max(observation_date)
FROM economic
UNION ALL
SELECT 'stg_us_market_data', count(*), count(DISTINCT series_id), max(date)
FROM market WHERE asset_class = 'TREASURY' AND NOT isnan(value)
UNION ALL
SELECT 'fct_us_economic_indicators', count(*), count(DISTINCT series_id), max(observation_date)
FROM economic WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND NOT isnan(value)
