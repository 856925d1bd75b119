-- The Vasicek parameters implied by regressing each three-month yield on the one before.
WITH pairs AS (
  SELECT curve_type, yield AS y, lag(yield) OVER (PARTITION BY curve_type ORDER BY date) AS x
  FROM latest_yields WHERE tenor = '3M' QUALIFY x IS NOT NULL
),
lines AS (
  SELECT curve_type, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
  FROM pairs GROUP BY curve_type HAVING count(*) >= 60 AND min(x) < max(x)
)
SELECT curve_type, count(*) AS pair_count, b AS persistence,
  CASE WHEN b > 0 AND b < 0.999999 THEN -252 * ln(b) END AS reversion_speed,
  CASE WHEN reversion_speed IS NOT NULL THEN a / (1 - b) END AS long_run_rate,
  sqrt(2 * reversion_speed * avg(pow(y - a - b * x, 2)) / (1 - b * b)) AS volatility
FROM pairs JOIN lines USING (curve_type) GROUP BY curve_type, a, b
