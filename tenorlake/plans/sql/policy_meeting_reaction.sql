-- Each curve point's move across each policy meeting.
SELECT day AS meeting_date, curve_type, tenor, max(date) FILTER (date < day) AS before_date,
  min(date) FILTER (date >= day) AS after_date,
  round(10000 * (
    arg_min(yield, date) FILTER (date >= day) - arg_max(yield, date) FILTER (date < day)
  ), 6) AS reaction_bp
FROM (SELECT DISTINCT day FROM csv_rows WHERE file_name = 'policy_meetings.csv')
JOIN latest_yields ON date BETWEEN day - 7 AND day + 7
GROUP BY day, curve_type, tenor HAVING reaction_bp IS NOT NULL
