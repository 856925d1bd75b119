-- Every futures row with the latest report on leveraged traders at or before its date.
SELECT contract_code, contract_month, date, open_interest, report_date, net_positions
FROM treasury_futures
ASOF LEFT JOIN (FROM position_reports WHERE category = 'LEVERAGED')
  ON contract_code = contract AND date >= report_date
