-- Every security with the terms of its first auction.
SELECT cusip, upper(a.security_type) AS security_type, issue_date, maturity_date,
  CASE WHEN upper(a.security_type) = 'BILL' THEN 0 ELSE rate END AS coupon_rate,
  security_term AS original_term,
  count(DISTINCT auction_date) OVER (PARTITION BY cusip) AS auction_count,
  (issue_date <= DATE '2024-12-31' AND maturity_date > DATE '2024-12-31') IS TRUE AS is_active
FROM (SELECT *, CASE WHEN NOT isnan(int_rate) THEN int_rate END AS rate FROM treasury_auctions) a
WHERE cusip IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cusip
  ORDER BY auction_date, _loaded_at DESC, issue_date, maturity_date, rate, a.security_type,
    security_term
) = 1
