-- Each curve's two-to-ten-year spread from the latest load of each leg.
SELECT curve_type, date, s.yield AS yield_2y, l.yield AS yield_10y,
  round(10000 * (l.yield - s.yield), 6) AS spread_bp,
  greatest(s._loaded_at, l._loaded_at) AS updated_at
FROM latest_yields s JOIN latest_yields l USING (curve_type, date)
WHERE s.tenor = '2Y' AND l.tenor = '10Y'
