-- The matching yield at each auction, and its moves over five observations before and after.
SELECT s.*, yield AS auction_yield, round(10000 * (yield - earlier), 6) AS before_bp,
  round(10000 * (later - yield), 6) AS after_bp
FROM (
  SELECT DISTINCT cusip, auction_date, govt_curve, replace(security_term, '-Year', 'Y') AS tenor
  FROM treasury_auctions
  WHERE upper(security_type) IN ('NOTE', 'BOND') AND regexp_full_match(security_term, '\d+-Year')
    AND cusip IS NOT NULL AND auction_date IS NOT NULL AND govt_curve IS NOT NULL
) s
ASOF LEFT JOIN (
  SELECT *, lag(yield, 5) OVER w AS earlier, lead(yield, 5) OVER w AS later
  FROM latest_yields WINDOW w AS (PARTITION BY curve_type, tenor ORDER BY date)
) y ON govt_curve = curve_type AND s.tenor = y.tenor AND auction_date >= date
