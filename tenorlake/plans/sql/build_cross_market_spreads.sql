-- Swap, funding and front-contract basis spreads, with their trailing statistics.
WITH spreads AS (
  SELECT 'SWAP_SPREAD' AS spread_type, govt_curve AS entity, curve_type AS counterpart,
    tenor AS tenor_1, date, spread_bp AS spread_value
  FROM @spread_swap
  UNION ALL
  SELECT 'TED', series_id, benchmark_id, NULL, date, spread_bp FROM @spread_series_pair
  UNION ALL
  SELECT 'FUT_CASH_BASIS', contract_code, NULL, NULL, date, gross_basis
  FROM @spread_futures_basis JOIN @futures_front_roll USING (contract_code, contract_month, date)
  WHERE is_cheapest
),
framed AS (
  SELECT *, list_reverse(list(spread_value) OVER (
      PARTITION BY spread_type, entity, counterpart, tenor_1 ORDER BY date ROWS 251 PRECEDING
    )) AS past
  FROM spreads
)
SELECT * EXCLUDE (past),
  CASE WHEN len(past) >= 20 AND list_min(past[:20]) < list_max(past[:20])
    THEN (spread_value - list_avg(past[:20])) / list_stddev_samp(past[:20]) END AS z_score_20d,
  CASE WHEN len(past) >= 60 AND list_min(past[:60]) < list_max(past[:60])
    THEN (spread_value - list_avg(past[:60])) / list_stddev_samp(past[:60]) END AS z_score_60d,
  CASE WHEN len(past) = 252 THEN len([x FOR x IN past IF x <= spread_value]) / 252 END
    AS percentile_1y
FROM framed
