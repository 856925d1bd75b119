-- Each rate series less its benchmark, on the days that both have.
SELECT p.series_id, benchmark_id, own.date, own.value, other.value AS benchmark_value,
  round(100 * (own.value - other.value), 6) AS spread_bp
FROM (
  SELECT DISTINCT series_id, benchmark_id FROM series_catalog
  WHERE active AND feed = 'MARKET' AND asset_class IN ('RATE', 'TREASURY')
) p
JOIN latest_market own ON own.series_id = p.series_id
JOIN latest_market other ON other.series_id = benchmark_id AND other.date = own.date
