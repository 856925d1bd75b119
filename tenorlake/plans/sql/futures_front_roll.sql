-- The most widely held delivery month of each future and day, as a continuous series.
WITH sessions AS (
  SELECT * FROM treasury_futures
  WHERE contract_code IS NOT NULL AND contract_month IS NOT NULL AND date IS NOT NULL
    AND open_interest IS NOT NULL AND isfinite(settlement)
  QUALIFY row_number() OVER (
    PARTITION BY contract_code, contract_month, date
    ORDER BY _loaded_at DESC, settlement DESC, open_interest DESC
  ) = 1
),
front AS (
  SELECT *, lag(date) OVER w AS prior_date, lag(contract_month) OVER w AS prior_month
  FROM (
    FROM sessions QUALIFY row_number() OVER (
      PARTITION BY contract_code, date ORDER BY open_interest DESC, contract_month
    ) = 1
  )
  WINDOW w AS (PARTITION BY contract_code ORDER BY date)
)
SELECT f.contract_code, f.date, f.contract_month, f.settlement,
  (f.contract_month <> prior_month) IS TRUE AS is_roll, f.settlement - p.settlement AS daily_change,
  sum(coalesce(daily_change, 0)) OVER (PARTITION BY f.contract_code ORDER BY f.date)
    AS cumulative_change
FROM front f LEFT JOIN sessions p
  ON p.contract_code = f.contract_code AND p.contract_month = f.contract_month
  AND p.date = prior_date
