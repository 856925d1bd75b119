-- The financed cost of each deliverable bond, less its coupons and its invoice price.
WITH terms AS (
  SELECT govt_curve, date AS repo_date, term_days, arg_max(rate, (_loaded_at, rate)) AS rate
  FROM repo_rates WHERE isfinite(rate) AND term_days > 0 AND date IS NOT NULL GROUP BY ALL
),
trades AS (
  SELECT *, delivery_date - date AS days,
    (SELECT max(repo_date) FROM terms t WHERE t.govt_curve = m.govt_curve AND repo_date <= date)
      AS repo_date
  FROM @futures_implied_repo
  JOIN (SELECT cusip, min(govt_curve) AS govt_curve FROM treasury_auctions GROUP BY ALL) m
    USING (cusip)
),
bracketed AS (
  SELECT trades.*, max({'days': term_days, 'rate': rate}) FILTER (term_days <= days) AS below,
    min({'days': term_days, 'rate': rate}) FILTER (term_days > days) AS above
  FROM trades LEFT JOIN terms USING (govt_curve, repo_date) GROUP BY ALL
)
SELECT contract_code, contract_month, date, cusip, implied_repo, repo_date,
  coalesce(below.rate + (above.rate - below.rate) * (days - below.days) / (above.days - below.days),
    below.rate, above.rate) AS repo_rate,
  purchase_price * (1 + repo_rate * days / 360) - coupon_income - invoice_price AS net_basis
FROM bracketed
