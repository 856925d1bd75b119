-- The values of every text column that has at most twenty.
SELECT table_name, column_name, text AS value, count(*) AS row_count
FROM cells WHERE kind = 'VARCHAR' AND text IS NOT NULL
  AND table_name IN ('market_data', 'treasury_yields', 'economic_indicators', 'swaption_vols')
GROUP BY table_name, column_name, text
QUALIFY count(*) OVER (PARTITION BY table_name, column_name) <= 20
