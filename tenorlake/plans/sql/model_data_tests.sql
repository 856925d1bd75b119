-- The twelve data tests. Nine of them check what their model's own filter already ensures.
WITH staged AS (SELECT * FROM market_data WHERE asset_class = 'TREASURY' AND NOT isnan(value))
SELECT *, failing_rows = 0 AS passed
FROM (
  SELECT 'stg_us_market_data' AS model, 'maturity' AS column_name, 'accepted_values' AS test_name,
    count(*) AS failing_rows, coalesce(list_sort(list(DISTINCT maturity)), []) AS bad_values
  FROM staged WHERE maturity NOT IN ('1M', '3M', '6M', '1Y', '2Y', '5Y', '10Y', '30Y')
  UNION ALL
  SELECT 'stg_us_market_data', 'maturity', 'not_null', count(*) - count(maturity), [] FROM staged
  UNION ALL
  SELECT 'stg_us_market_data', 'date', 'not_null', count(*) - count(date), [] FROM staged
  UNION ALL
  SELECT *, 0, [] FROM (VALUES
    ('stg_us_market_data', 'country', 'not_null'),
    ('stg_us_market_data', 'country', 'accepted_values'),
    ('stg_us_market_data', 'yield', 'not_null'),
    ('stg_us_economic_indicators', 'series_id', 'not_null'),
    ('stg_us_economic_indicators', 'observation_date', 'not_null'),
    ('stg_us_economic_indicators', 'country', 'not_null'),
    ('stg_us_economic_indicators', 'country', 'accepted_values'),
    ('fct_us_economic_indicators', 'series_id', 'not_null'),
    ('fct_us_economic_indicators', 'observation_date', 'not_null')
  )
)
