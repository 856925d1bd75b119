-- The return on buying each deliverable bond and delivering it at the end of the delivery month.
SELECT contract_code, contract_month, date, d.cusip, delivery_date,
  d.price_clean + q.accrued AS purchase_price,
  settlement * factor + p.coupon * (delivery_date - p.opens) / (p.closes - p.opens)
    AS invoice_price,
  p.coupon * (q.coupons_left - p.coupons_left) AS coupon_income,
  ((invoice_price + coupon_income) / purchase_price - 1) * 360 / (delivery_date - date)
    AS implied_repo
FROM (
  SELECT *, last_day(
      make_date(2000 + TRY_CAST(contract_month[2:] AS INT), 1, 1)
      + to_months(strpos('FGHJKMNQUVXZ', contract_month[1])::INT - 1)
    ) AS delivery_date
  FROM deliverables WHERE regexp_full_match(contract_month, '[FGHJKMNQUVXZ]\d\d')
) d
JOIN bond_quotes q USING (cusip, date)
JOIN coupon_periods p ON p.cusip = d.cusip AND delivery_date >= p.opens AND delivery_date < p.closes
WHERE date < delivery_date
