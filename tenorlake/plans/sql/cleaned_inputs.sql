-- Cleaned views of the input tables. Every other statement in this folder may use them.
WITH
feed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(date AS DATE) END AS day,
    CASE WHEN regexp_full_match(realtime_start, '\d{4}-\d\d-\d\d')
      THEN TRY_CAST(realtime_start AS DATE) END AS released,
    CASE WHEN regexp_full_match(realtime_end, '\d{4}-\d\d-\d\d')
      THEN TRY_CAST(realtime_end AS DATE) END AS valid_until,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS number,
    date IS NOT NULL AND day IS NULL AS bad_date,
    (realtime_start IS NOT NULL AND released IS NULL)
      OR (realtime_end IS NOT NULL AND valid_until IS NULL) AS bad_release
  FROM series_feed
),
active_series AS (
  SELECT *, EXISTS (
      SELECT 1 FROM feed f
      WHERE f.series_id = c.series_id AND (f.bad_date OR (c.feed = 'ECONOMIC' AND f.bad_release))
    ) AS corrupt
  FROM series_catalog c
  WHERE active AND series_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.feed, series_id ORDER BY line_no DESC) = 1
),
fetched AS (
  SELECT *, TIMESTAMP '2025-04-05 00:00:00' AS _loaded_at
  FROM feed JOIN active_series s USING (series_id)
  WHERE NOT corrupt AND day BETWEEN DATE '1800-01-01' AND DATE '2025-03-31'
    AND (s.feed <> 'ECONOMIC' OR coalesce(released, day) <= DATE '2025-03-31')
),
market_batch AS (
  SELECT series_id, day AS date, number AS value, indicator, asset_class, maturity, source,
    _loaded_at, fetched_at
  FROM fetched WHERE feed = 'MARKET' AND number IS NOT NULL
),
curve_batch AS (
  SELECT series_id, day AS date, tenor, number / 100 AS yield, indicator, curve_type,
    NULL::DOUBLE AS bid, NULL::DOUBLE AS ask, source, _loaded_at
  FROM fetched WHERE feed = 'CURVE'
),
economic_batch AS (
  SELECT series_id, category, subcategory, day AS observation_date, number AS value,
    coalesce(released, day) AS realtime_start, coalesce(valid_until, released, day) AS realtime_end,
    indicator, unit, source, frequency, _loaded_at, fetched_at
  FROM fetched WHERE feed = 'ECONOMIC' AND number IS NOT NULL
),
new_market_rows AS (
  SELECT * EXCLUDE (fetched_at) FROM market_batch b
  WHERE NOT EXISTS (
    SELECT 1 FROM market_data m WHERE m.series_id = b.series_id AND m.date >= b.date
  )
),
new_curve_rows AS (
  SELECT * FROM curve_batch b
  WHERE NOT EXISTS (
    SELECT 1 FROM treasury_yields y
    WHERE y.curve_type = b.curve_type AND y.tenor = b.tenor AND y.date >= b.date
  )
),
new_economic_rows AS (
  SELECT * EXCLUDE (fetched_at)
  FROM economic_batch
  ANTI JOIN economic_indicators USING (series_id, observation_date, realtime_start)
  QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date, realtime_start
    ORDER BY fetched_at DESC, value DESC, realtime_end DESC
  ) = 1
),
csv_rows AS (
  SELECT file_name, line_id,
    [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
    CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
      THEN TRY_CAST(fields[1] AS DATE) END AS day
  FROM reference_lines
  QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND line_text <> ''
),
calendar_days AS (
  SELECT day::DATE AS date
  FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
),
business_days AS (
  SELECT date FROM calendar_days WHERE isodow(date) <= 5
  EXCEPT SELECT day FROM csv_rows WHERE file_name = 'holidays.csv'
),
latest_market AS (
  SELECT series_id, date, value FROM market_data
  WHERE series_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY _loaded_at DESC, value DESC) = 1
),
latest_yields AS (
  SELECT curve_type, tenor, date, yield, _loaded_at FROM treasury_yields
  WHERE curve_type IS NOT NULL AND tenor IS NOT NULL AND date IS NOT NULL AND isfinite(yield)
  QUALIFY row_number() OVER (
    PARTITION BY curve_type, tenor, date ORDER BY _loaded_at DESC, yield DESC
  ) = 1
),
curve_points AS (
  SELECT curve_type, date, yield,
    TRY_CAST(tenor[:-2] AS DOUBLE) / CASE WHEN tenor LIKE '%M' THEN 12 ELSE 1 END AS years
  FROM latest_yields WHERE regexp_full_match(tenor, '0*[1-9]\d*[MY]')
  QUALIFY row_number() OVER (
    PARTITION BY curve_type, date, years ORDER BY _loaded_at DESC, yield DESC
  ) = 1
),
-- From `low`, included, to `high` years, a curve's yield at t is yield + slope * (t - years).
curve_segments AS (
  SELECT *, years AS low, coalesce(lead(years) OVER w, 'infinity'::DOUBLE) AS high,
    coalesce((lead(yield) OVER w - yield) / (lead(years) OVER w - years), 0) AS slope
  FROM curve_points WINDOW w AS (PARTITION BY curve_type, date ORDER BY years)
  UNION ALL
  SELECT curve_type, date, arg_min(yield, years), 0, 0, min(years), 0
  FROM curve_points GROUP BY curve_type, date
),
vintages AS (
  SELECT series_id, observation_date, realtime_start, value FROM economic_indicators
  WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND realtime_start IS NOT NULL
    AND isfinite(value)
  QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date, realtime_start ORDER BY _loaded_at DESC, value DESC
  ) = 1
),
latest_prices AS (
  SELECT cusip, date, price_clean, CASE WHEN isfinite(bid) THEN bid END AS bid_price,
    CASE WHEN isfinite(ask) THEN ask END AS ask_price
  FROM treasury_prices
  WHERE cusip IS NOT NULL AND date IS NOT NULL AND isfinite(price_clean) AND price_clean > 0
  QUALIFY row_number() OVER (
    PARTITION BY cusip, date
    ORDER BY _loaded_at DESC, price_clean DESC, bid_price DESC NULLS LAST, ask_price DESC NULLS LAST
  ) = 1
),
bonds AS (
  SELECT cusip, 50 * max(int_rate) FILTER (isfinite(int_rate) AND int_rate >= 0) AS coupon,
    max(maturity_date) AS matures, min(issue_date) AS issued
  FROM treasury_auctions WHERE cusip IS NOT NULL AND upper(security_type) IN ('NOTE', 'BOND')
  GROUP BY cusip HAVING coupon IS NOT NULL AND matures IS NOT NULL
),
-- Each coupon period of the last century of a bond's life, with the coupons due from its end on.
coupon_periods AS (
  SELECT bonds.*, k + 1 AS coupons_left,
    (matures - to_months(6 * k::INT + 6))::DATE AS opens,
    (matures - to_months(6 * k::INT))::DATE AS closes
  FROM bonds, range(200) AS periods(k)
),
bond_quotes AS (
  SELECT p.*, c.* EXCLUDE (cusip), (closes - date) / (closes - opens) AS period_left,
    coupon * (date - opens) / (closes - opens) AS accrued
  FROM latest_prices p
  JOIN coupon_periods c ON p.cusip = c.cusip AND date >= opens AND date < closes
),
deliverables AS (
  SELECT contract_code, contract_month, date, cusip, price_clean, settlement, factor
  FROM (
    SELECT * FROM (
      SELECT cusip, _loaded_at, unnest(conversion_factors, recursive := true) FROM treasury_auctions
    )
    WHERE isfinite(factor) AND factor > 0
    QUALIFY row_number() OVER (
      PARTITION BY cusip, contract_code, contract_month ORDER BY _loaded_at DESC, factor DESC
    ) = 1
  )
  JOIN latest_prices USING (cusip)
  JOIN (
    SELECT * FROM treasury_futures WHERE isfinite(settlement) AND settlement > 0
    QUALIFY row_number() OVER (
      PARTITION BY contract_code, contract_month, date ORDER BY _loaded_at DESC, settlement DESC
    ) = 1
  ) USING (contract_code, contract_month, date)
),
position_reports AS (
  SELECT contract, category, report_date, long_positions, short_positions,
    long_positions - short_positions AS net_positions
  FROM trader_positions
  WHERE contract IS NOT NULL AND category IS NOT NULL AND report_date IS NOT NULL
    AND long_positions IS NOT NULL AND short_positions IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY contract, category, report_date
    ORDER BY _loaded_at DESC, long_positions DESC, short_positions DESC
  ) = 1
),
normal_vols AS (
  SELECT govt_curve, date, expiry, tenor, strike, TRY_CAST(volatility AS DOUBLE) AS vol
  FROM swaption_vols
  WHERE vol_type = 'NORMAL' AND govt_curve IS NOT NULL AND date IS NOT NULL AND expiry IS NOT NULL
    AND tenor IS NOT NULL AND strike IS NOT NULL AND isfinite(vol)
    AND regexp_full_match(volatility, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  QUALIFY row_number() OVER (
    PARTITION BY govt_curve, date, expiry, tenor, strike ORDER BY _loaded_at DESC, vol DESC
  ) = 1
),
-- One row per table, row and column, with the column's type and its value as text; NaN is null.
cells AS (
  SELECT table_name, row_id, column_name, cell.kind,
    CASE WHEN cell.kind <> 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS text
  FROM (
    SELECT 'market_data' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM market_data
    UNION ALL BY NAME
    SELECT 'treasury_yields' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM treasury_yields
    UNION ALL BY NAME
    SELECT 'economic_indicators' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM economic_indicators
    UNION ALL BY NAME
    SELECT 'treasury_futures' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM treasury_futures
    UNION ALL BY NAME
    SELECT 'treasury_prices' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM treasury_prices
    UNION ALL BY NAME
    SELECT 'swaption_vols' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM swaption_vols
    UNION ALL BY NAME
    SELECT 'series_feed' AS table_name, row_number() OVER () AS row_id,
      {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM series_feed
  ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
)
