-- The vendor's rows whose volatility is a number or absent, in the declared columns.
SELECT govt_curve, date, expiry, tenor, strike, vol_type,
  TRY_CAST(v.volatility AS DOUBLE) AS volatility, NULL::DOUBLE AS delta, source, _loaded_at
FROM swaption_vols v
WHERE v.volatility IS NULL OR (
  regexp_full_match(v.volatility, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(TRY_CAST(v.volatility AS DOUBLE))
)
