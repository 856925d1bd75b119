-- Every swap quote with its convention's lag and the business day on which it settles.
WITH conventions AS (
  SELECT fields[1] AS curve_type,
    CASE WHEN regexp_full_match(fields[6], '\d{1,3}') THEN TRY_CAST(fields[6] AS INT) END
      AS settlement_lag
  FROM csv_rows WHERE file_name = 'swap_conventions.csv'
  QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
),
quotes AS (
  SELECT govt_curve, curve_type, date, tenor, quote_type, settlement_lag
  FROM swap_rates LEFT JOIN conventions USING (curve_type)
),
settlements AS (
  SELECT q.date, settlement_lag, b.date AS settlement_date
  FROM (SELECT DISTINCT date, settlement_lag FROM quotes WHERE year(date) >= 2000) q
  JOIN business_days b ON b.date >= q.date + sign(settlement_lag)::INT
  QUALIFY row_number() OVER (PARTITION BY q.date, settlement_lag ORDER BY b.date)
    = greatest(settlement_lag, 1)
)
SELECT * FROM quotes LEFT JOIN settlements USING (date, settlement_lag)
