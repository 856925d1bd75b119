-- Economic rows with a label outside its domain.
WITH providers AS (
  SELECT fields[1] AS code FROM csv_rows WHERE file_name = 'sources.csv' AND code IS NOT NULL
),
judged AS (
  SELECT series_id, observation_date, realtime_start, frequency, source, unit, [
    CASE WHEN frequency NOT IN ('BIZDAILY', 'DAILY', 'WEEKLY', 'MONTHLY', 'QUARTERLY', 'ANNUAL')
      THEN 'frequency' END,
    CASE WHEN EXISTS (FROM providers) AND source NOT IN (FROM providers) THEN 'source' END,
    CASE WHEN unit NOT IN ('PERCENT', 'INDEX', 'BILLIONS', 'MILLIONS', 'THOUSANDS', 'RATE')
      THEN 'unit' END
  ] AS verdicts
  FROM economic_indicators
)
SELECT * EXCLUDE (verdicts), [v FOR v IN verdicts IF v IS NOT NULL] AS reasons
FROM judged WHERE len(reasons) > 0
