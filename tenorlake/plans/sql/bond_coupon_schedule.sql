-- Every payment of every note and bond after its issue.
SELECT cusip, closes AS payment_date,
  (row_number() OVER (PARTITION BY cusip ORDER BY closes))::INT AS payment_no, coupon,
  if(closes = matures, 100, 0)::DOUBLE AS principal
FROM coupon_periods WHERE closes > issued
