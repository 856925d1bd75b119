-- Discount factors half-year by half-year, and the rates that they imply.
WITH RECURSIVE coupons AS (
  SELECT curve_type, date, k, (yield + slope * (k / 2 - years)) / 2 AS coupon
  FROM curve_segments JOIN range(1, 61) AS periods(k) ON k / 2 >= low AND k / 2 < high
),
factors AS (
  SELECT curve_type, date, 0::BIGINT AS k, 1::DOUBLE AS before, 1::DOUBLE AS factor,
    0::DOUBLE AS annuity
  FROM coupons WHERE k = 1
  UNION ALL
  SELECT curve_type, date, k, factor, solved, annuity + solved
  FROM (
    SELECT c.*, factor, annuity, (1 - coupon * annuity) / (1 + coupon) AS ratio,
      CASE WHEN ratio > 0 AND isfinite(ratio) THEN ratio END AS solved
    FROM factors f
    JOIN coupons c ON c.curve_type = f.curve_type AND c.date = f.date AND c.k = f.k + 1
  )
)
SELECT curve_type, date, k / 2 AS maturity_years, factor AS discount_factor,
  2 * (pow(factor, -1 / k) - 1) AS spot_rate, 2 * (before / factor - 1) AS forward_rate
FROM factors WHERE k IN (1, 2, 4, 6, 10, 14, 20, 40, 60)
