-- The years from each quoted day to maturity under five day counts.
WITH spans AS (
  SELECT *, least(day(date), 30) AS d1,
    360 * (year(maturity_date) - year(date)) + 30 * (month(maturity_date) - month(date)) - d1
      AS base
  FROM (SELECT DISTINCT cusip, date FROM treasury_prices)
  JOIN (SELECT cusip, max(maturity_date) AS maturity_date FROM treasury_auctions GROUP BY cusip)
    USING (cusip)
  WHERE date < maturity_date
)
SELECT cusip, date, maturity_date,
  list_sum([
    (least(maturity_date, make_date(y + 1, 1, 1)) - greatest(date, make_date(y, 1, 1)))
      / (make_date(y + 1, 1, 1) - make_date(y, 1, 1))
    FOR y IN generate_series(year(date), year(maturity_date))
  ]) AS act_act,
  (maturity_date - date) / 360 AS act_360, (maturity_date - date) / 365 AS act_365,
  (base + if(day(maturity_date) = 31 AND d1 = 30, 30, day(maturity_date))) / 360 AS thirty_360,
  (base + least(day(maturity_date), 30)) / 360 AS thirty_e_360
FROM spans
