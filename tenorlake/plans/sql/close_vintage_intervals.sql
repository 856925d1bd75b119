-- Every vintage, valid until the day before the next.
SELECT series_id, observation_date, realtime_start,
  coalesce(lead(realtime_start) OVER w - 1, DATE '9999-12-31') AS realtime_end, value,
  (row_number() OVER w)::INT AS vintage_no, lead(realtime_start) OVER w IS NULL AS is_current
FROM vintages WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY realtime_start)
