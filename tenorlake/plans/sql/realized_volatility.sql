-- The annualised standard deviation of each instrument's last 20, 60 and 252 changes.
WITH changes AS (
  SELECT 'RATE' AS instrument_kind, tenor || '_' || curve_type AS instrument, date,
    10000 * (yield - lag(yield) OVER (PARTITION BY curve_type, tenor ORDER BY date)) AS change
  FROM latest_yields
  UNION ALL
  SELECT 'PRICE', cusip, date,
    ln(price_clean / lag(price_clean) OVER (PARTITION BY cusip ORDER BY date))
  FROM latest_prices
),
framed AS (
  SELECT *, list_reverse(list(change) OVER (
      PARTITION BY instrument_kind, instrument ORDER BY date ROWS 251 PRECEDING
    )) AS past
  FROM changes WHERE change IS NOT NULL
)
SELECT instrument_kind, instrument, date, window_days,
  CASE instrument_kind WHEN 'PRICE' THEN vol END AS realized_vol,
  CASE instrument_kind WHEN 'RATE' THEN vol END AS realized_vol_bp
FROM (
  SELECT *, list_stddev_samp(past[:window_days]) * sqrt(252) AS vol
  FROM framed, (VALUES (20), (60), (252)) AS windows(window_days) WHERE len(past) >= window_days
)
