-- The size and date span of each partition of six tables.
SELECT table_name, nullif(label, '') AS partition_value, count(*) AS row_count,
  min(date) AS first_date, max(date) AS last_date
FROM (
  SELECT 'market_data' AS table_name, asset_class AS label, date FROM market_data
  UNION ALL SELECT 'economic_indicators', category, observation_date FROM economic_indicators
  UNION ALL SELECT 'treasury_auctions', security_type, auction_date FROM treasury_auctions
  UNION ALL SELECT 'treasury_futures', contract_type, date FROM treasury_futures
  UNION ALL SELECT 'swap_rates', curve_type, date FROM swap_rates
  UNION ALL SELECT 'treasury_prices', strftime(date, '%Y-%m'), date FROM treasury_prices
)
GROUP BY ALL
