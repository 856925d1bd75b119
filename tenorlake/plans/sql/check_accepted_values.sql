-- The unexpected maturities of staged government yields, with their row counts.
SELECT 'stg_us_market_data' AS model, 'maturity' AS column_name, maturity AS value,
  count(*) AS row_count
FROM market_data m
WHERE asset_class = 'TREASURY' AND NOT isnan(m.value)
  AND maturity NOT IN ('1M', '3M', '6M', '1Y', '2Y', '5Y', '10Y', '30Y')
GROUP BY maturity
