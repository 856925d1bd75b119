-- The mean landed yield of each curve point in each month.
SELECT curve_type, tenor, last_day(date) AS month_end, count(yield) AS yield_count,
  avg(yield) AS mean_yield
FROM curve_batch WHERE curve_type IS NOT NULL AND tenor IS NOT NULL
GROUP BY ALL
