-- The calendar without and with holidays.
WITH holidays AS (
  SELECT day AS date, fields[2] AS holiday_name FROM csv_rows WHERE file_name = 'holidays.csv'
  QUALIFY line_id = max(line_id) OVER (PARTITION BY day)
),
days AS (
  SELECT *, isodow(date) <= 5 AND is_holiday IS NOT TRUE AS is_business_day
  FROM (
    SELECT 'HOLIDAYS' AS calendar, c.date, h.date IS NOT NULL AS is_holiday, holiday_name
    FROM calendar_days c LEFT JOIN holidays h ON c.date = h.date
    UNION ALL SELECT 'PLAIN', date, NULL, NULL FROM calendar_days
  )
),
open_days AS (SELECT calendar AS name, date AS open_day FROM days WHERE is_business_day)
SELECT calendar, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
  month(date)::INT AS month, day(date)::INT AS day, isodow(date)::INT AS day_of_week,
  dayname(date) AS day_name, is_business_day, month(date + 1) <> month(date) AS is_month_end,
  quarter(date + 1) <> quarter(date) AS is_quarter_end, year(date + 1) <> year(date) AS is_year_end,
  is_holiday, holiday_name, earlier.open_day AS prior_business_day,
  later.open_day AS next_business_day
FROM days
ASOF LEFT JOIN open_days earlier ON calendar = earlier.name AND date > earlier.open_day
ASOF LEFT JOIN open_days later ON calendar = later.name AND date < later.open_day
