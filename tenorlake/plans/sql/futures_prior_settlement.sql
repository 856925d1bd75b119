-- Each settlement with the one before it in the same delivery month.
SELECT contract_code, contract_month, date, settlement, lag(date) OVER w AS prior_date,
  lag(settlement) OVER w AS prior_settlement, settlement - prior_settlement AS settlement_change
FROM (
  SELECT * FROM treasury_futures
  WHERE contract_code IS NOT NULL AND contract_month IS NOT NULL AND date IS NOT NULL
    AND isfinite(settlement)
  QUALIFY row_number() OVER (
    PARTITION BY contract_code, contract_month, date ORDER BY _loaded_at DESC, settlement DESC
  ) = 1
)
WINDOW w AS (PARTITION BY contract_code, contract_month ORDER BY date)
