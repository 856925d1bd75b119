-- Statistics of all bond prices in every period of load time, empty ones included.
WITH frequencies(frequency, step) AS (VALUES
  ('HOUR', INTERVAL 1 HOUR), ('DAY', INTERVAL 1 DAY), ('WEEK', INTERVAL 7 DAY),
  ('MONTH', INTERVAL 1 MONTH), ('QUARTER', INTERVAL 3 MONTH), ('YEAR', INTERVAL 1 YEAR)
),
placed AS (
  SELECT frequency, step, date_trunc(frequency, _loaded_at)::TIMESTAMP AS start,
    CASE WHEN isfinite(price_clean) THEN price_clean END AS value
  FROM treasury_prices, frequencies
),
periods AS (
  SELECT frequency, step, unnest(generate_series(min(start), max(start), step)) AS start
  FROM placed GROUP BY frequency, step
)
SELECT frequency,
  CASE frequency WHEN 'HOUR' THEN start ELSE start + step - INTERVAL 1 DAY END AS bucket,
  count(value) AS value_count, coalesce(sum(value), 0) AS value_sum, avg(value) AS value_mean,
  min(value) AS value_min, max(value) AS value_max, median(value) AS value_median,
  stddev_samp(value) AS value_std
FROM periods LEFT JOIN placed USING (frequency, step, start) GROUP BY ALL
