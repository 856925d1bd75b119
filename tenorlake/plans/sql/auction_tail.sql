-- Each auction's clearing yield over the last curve before its day.
WITH sales AS (
  SELECT govt_curve, cusip, auction_date, upper(a.security_type) AS security_type,
    if(maturity_date > auction_date, (maturity_date - auction_date) / 365.25::DOUBLE, NULL)
      AS years_left,
    if(isfinite(high_investment_rate), high_investment_rate, NULL) AS auction_yield,
    (SELECT max(date) FROM curve_points WHERE curve_type = govt_curve AND date < auction_date)
      AS curve_date
  FROM treasury_auctions a
  WHERE cusip IS NOT NULL AND auction_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY govt_curve, cusip, auction_date
    ORDER BY auction_yield + years_left IS NULL, _loaded_at DESC, auction_yield DESC NULLS LAST,
      years_left DESC NULLS LAST, upper(a.security_type) DESC NULLS LAST
  ) = 1
)
SELECT sales.*, yield + slope * (years_left - years) AS curve_yield,
  if(security_type = 'TIPS', NULL, 10000 * (auction_yield - curve_yield)) AS tail_bp
FROM sales LEFT JOIN curve_segments
  ON curve_type = govt_curve AND date = curve_date AND years_left >= low AND years_left < high
