-- The Engle-Granger test of the seven-year yield against a mix of five and ten years.
WITH days AS (
  SELECT curve_type, date, max(yield) FILTER (tenor = '7Y') AS y,
    round(0.6 * max(yield) FILTER (tenor = '5Y') + 0.4 * max(yield) FILTER (tenor = '10Y'), 10) AS x
  FROM latest_yields GROUP BY curve_type, date HAVING x + y IS NOT NULL
),
lines AS (
  SELECT curve_type, count(*) AS day_count, regr_intercept(y, x) AS intercept,
    regr_slope(y, x) AS hedge_ratio
  FROM days GROUP BY curve_type HAVING count(*) >= 60 AND min(x) < max(x)
),
errors AS (
  SELECT *, y - intercept - hedge_ratio * x AS e,
    lag(e) OVER (PARTITION BY curve_type ORDER BY date) AS before
  FROM days JOIN lines USING (curve_type)
),
pulls AS (
  SELECT curve_type, sum((e - before) * before) / sum(before * before) AS pull
  FROM errors GROUP BY ALL
),
tests AS (
  SELECT curve_type, pull AS adjustment, sum(pow(e - before - pull * before, 2)) AS leftover,
    pull / sqrt(leftover / (count(*) - 2) / sum(before * before)) AS t_stat
  FROM errors JOIN pulls USING (curve_type)
  GROUP BY curve_type, pull HAVING sum(e * e) >= 1e-16 AND leftover >= 1e-16
)
SELECT * EXCLUDE (leftover), t_stat < -3.34 AS is_cointegrated
FROM lines LEFT JOIN tests USING (curve_type)
