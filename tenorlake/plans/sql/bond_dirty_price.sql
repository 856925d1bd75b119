-- The coupon period, accrued interest and dirty price of every bond quote.
SELECT cusip, date, price_clean, opens AS prior_coupon_date, closes AS next_coupon_date,
  accrued AS accrued_interest, price_clean + accrued AS price_dirty
FROM bond_quotes
