-- Each curve point's mean change on the days of five calendar effects, against its other days.
WITH changes AS (
  SELECT *, round(10000 * (yield - lag(yield) OVER (
      PARTITION BY curve_type, tenor ORDER BY date)), 6) AS bp,
    isodow(date) <= 5 AND len([n FOR n IN range(last_day(date) - date + 1)
      IF isodow(date + n::INT) <= 5]) <= 3 AS ends_month
  FROM latest_yields
),
sides AS (
  SELECT curve_type, tenor, effect, if(applies, bp, NULL) AS own, if(applies, NULL, bp) AS other
  FROM (
    SELECT *, unnest(['MONTH_END', 'QUARTER_END', 'JANUARY', 'SUMMER', 'YEAR_END']) AS effect,
      unnest([ends_month, ends_month AND month(date) IN (3, 6, 9, 12), month(date) = 1,
        month(date) IN (7, 8), month(date) >= 11]) AS applies
    FROM changes
  )
)
SELECT curve_type, tenor, effect, count(own) AS day_count, avg(own) AS mean_bp,
  count(other) AS other_count, avg(other) AS other_mean_bp,
  CASE WHEN count(DISTINCT own) > 1 OR count(DISTINCT other) > 1 THEN
    (mean_bp - other_mean_bp) / sqrt(var_samp(own) / day_count + var_samp(other) / other_count)
  END AS t_statistic
FROM sides GROUP BY curve_type, tenor, effect HAVING day_count > 0
