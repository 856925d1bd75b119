-- Every market row with the attributes of its day in a calendar without holidays.
WITH days AS (
  SELECT date, date - CASE isodow(date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS earlier,
    date + CASE isodow(date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS later
  FROM calendar_days
)
SELECT series_id, m.date, CASE WHEN NOT isnan(value) THEN value END AS value,
  year(d.date)::INT AS year, quarter(d.date)::INT AS quarter, isodow(d.date)::INT AS day_of_week,
  isodow(d.date) <= 5 AS is_business_day, d.date = last_day(d.date) AS is_month_end,
  quarter(d.date + 1) <> quarter(d.date) AS is_quarter_end,
  CASE WHEN year(earlier) >= 2000 THEN earlier END AS prior_business_day,
  CASE WHEN year(later) <= 2030 THEN later END AS next_business_day
FROM market_data m LEFT JOIN days d ON m.date = d.date
