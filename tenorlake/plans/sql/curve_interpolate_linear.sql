-- Every daily curve at nine maturities, by straight lines.
SELECT curve_type, date, t AS maturity_years, yield + slope * (t - years) AS yield, point_count
FROM curve_segments
JOIN unnest([0.05, 0.75, 1.5, 4, 8.5, 10, 15, 25, 40]::DOUBLE[]) AS maturities(t)
  ON t >= low AND t < high
JOIN (SELECT curve_type, date, count(*)::INT AS point_count FROM curve_points GROUP BY ALL)
  USING (curve_type, date)
