-- Each delivery month against the next one that trades on the same day.
SELECT contract_code, contract_month, date, lead(contract_month) OVER w AS next_month,
  settlement - lead(settlement) OVER w AS calendar_spread,
  lead(open_interest) OVER w / nullif(open_interest + lead(open_interest) OVER w, 0) AS rolled_share
FROM (
  SELECT * FROM treasury_futures
  WHERE contract_code IS NOT NULL AND date IS NOT NULL AND isfinite(settlement)
    AND regexp_full_match(contract_month, '[FGHJKMNQUVXZ]\d\d')
  QUALIFY row_number() OVER (
    PARTITION BY contract_code, contract_month, date
    ORDER BY _loaded_at DESC, settlement DESC, open_interest DESC NULLS LAST
  ) = 1
)
WINDOW w AS (PARTITION BY contract_code, date ORDER BY contract_month[2:], contract_month[1])
QUALIFY next_month IS NOT NULL
