-- The newest reading of every series as known at each month end.
SELECT s.series_id, c.date AS as_of_date, observation_date, realtime_start, value
FROM (SELECT DISTINCT series_id FROM vintages) s
JOIN calendar_days c ON c.date = last_day(c.date) AND year(c.date) BETWEEN 2019 AND 2024
LEFT JOIN vintages v ON v.series_id = s.series_id AND realtime_start <= c.date
QUALIFY row_number() OVER (
  PARTITION BY s.series_id, c.date ORDER BY observation_date DESC, realtime_start DESC
) = 1
