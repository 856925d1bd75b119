-- Each policy meeting with its change of the target rate.
WITH meetings AS (
  SELECT day, fields[2] AS stated,
    [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END FOR f IN fields] AS numbers
  FROM csv_rows WHERE file_name = 'policy_meetings.csv' AND day IS NOT NULL
  QUALIFY line_id = max(line_id) OVER (PARTITION BY day)
),
changed AS (
  SELECT *, round(10000 * (numbers[3] - (
      SELECT arg_max(e.numbers[3], e.day) FROM meetings e
      WHERE e.day < m.day AND e.numbers[3] IS NOT NULL
    )), 6) AS rate_change
  FROM meetings m
)
SELECT day AS meeting_date,
  coalesce(stated, CASE WHEN rate_change = 0 THEN 'NO_CHANGE' WHEN rate_change <> 0
    THEN 'RATE_CHANGE' END) AS decision_type,
  numbers[3] AS target_rate, rate_change, numbers[4] AS dot_plot_median
FROM changed
