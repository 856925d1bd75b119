-- The tables of a freshly set up lake, with their column and row counts.
SELECT 'raw' AS schema_name, table_name, column_count, 0::BIGINT AS row_count
FROM (VALUES
  ('us_market_data', 8), ('us_economic_indicators', 12), ('fomc_events', 7),
  ('us_treasury_yields', 10), ('us_treasury_prices', 12), ('us_treasury_auctions', 14),
  ('us_treasury_futures', 13), ('us_swap_rates', 7), ('us_swaption_vols', 9),
  ('us_capfloor_vols', 8), ('calculated_spreads', 10), ('cftc_positioning', 9),
  ('realized_volatility', 6), ('fitted_curve_parameters', 8)
) AS tables(table_name, column_count)
UNION ALL SELECT 'ref', 'treasury_securities', 11, 0
UNION ALL SELECT 'ref', 'date_dimension', 15, count(*) FROM calendar_days
UNION ALL SELECT 'ref', 'us_economic', 8, count(*) FROM series_catalog WHERE feed = 'ECONOMIC'
UNION ALL
SELECT 'ref', name, 7, (SELECT count(*) FROM csv_rows WHERE file_name = name || '.csv')
FROM unnest(['countries', 'sources', 'swap_conventions']) AS files(name)
