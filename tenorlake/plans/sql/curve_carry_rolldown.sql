-- The three-month carry and roll-down of every curve point of a year or more.
SELECT p.curve_type, p.date, p.years AS maturity_years, p.yield,
  2500 * (p.yield - (f.yield + f.slope * (0.25 - f.years))) AS carry_bp,
  10000 * (p.yield - (r.yield + r.slope * (p.years - 0.25 - r.years))) AS rolldown_bp
FROM curve_points p
JOIN curve_segments f USING (curve_type, date)
JOIN curve_segments r USING (curve_type, date)
WHERE p.years >= 1 AND 0.25 >= f.low AND 0.25 < f.high
  AND p.years - 0.25 >= r.low AND p.years - 0.25 < r.high
