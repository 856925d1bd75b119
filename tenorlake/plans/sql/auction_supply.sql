-- Each market's issuance, redemptions and debt outstanding by month.
WITH sales AS (
  SELECT * FROM treasury_auctions
  WHERE govt_curve IS NOT NULL AND cusip IS NOT NULL AND auction_date IS NOT NULL
    AND maturity_date > issue_date AND total_accepted_amt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY govt_curve, cusip, auction_date, issue_date, maturity_date
    ORDER BY _loaded_at DESC, total_accepted_amt DESC
  ) = 1
),
months AS (
  SELECT DISTINCT govt_curve, last_day(unnest([issue_date, maturity_date])) AS month_end FROM sales
)
SELECT govt_curve, month_end,
  sum(if(last_day(issue_date) = month_end, total_accepted_amt, 0))::BIGINT AS issued_amt,
  sum(if(last_day(maturity_date) = month_end, total_accepted_amt, 0))::BIGINT AS matured_amt,
  sum(if(issue_date <= month_end AND maturity_date > month_end, total_accepted_amt, 0))::BIGINT
    AS outstanding_amt
FROM months JOIN sales USING (govt_curve) GROUP BY govt_curve, month_end
