-- Statistics of every market series and provider in each period that has a row.
SELECT frequency, series_id, source,
  (date_trunc(frequency, date) + step - INTERVAL 1 DAY)::TIMESTAMP AS bucket,
  count(number) AS value_count, coalesce(sum(number), 0) AS value_sum, avg(number) AS value_mean,
  min(number) AS value_min, max(number) AS value_max, median(number) AS value_median,
  stddev_samp(number) AS value_std
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS number FROM market_data),
  (VALUES ('WEEK', INTERVAL 7 DAY), ('MONTH', INTERVAL 1 MONTH), ('QUARTER', INTERVAL 3 MONTH),
    ('YEAR', INTERVAL 1 YEAR)) AS frequencies(frequency, step)
WHERE series_id IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
