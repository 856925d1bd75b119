-- The least and greatest value of every number and time column.
SELECT table_name, column_name, column_kind, min(number) AS min_number, max(number) AS max_number,
  min(day) AS min_date, max(day) AS max_date
FROM (
  SELECT *, CASE WHEN kind IN ('DATE', 'TIMESTAMP') THEN 'TIME' ELSE 'NUMERIC' END AS column_kind,
    CASE WHEN column_kind = 'NUMERIC' THEN TRY_CAST(text AS DOUBLE) END AS number,
    CASE WHEN column_kind = 'TIME' THEN TRY_CAST(text[:10] AS DATE) END AS day
  FROM cells WHERE kind <> 'VARCHAR' AND text IS NOT NULL
    AND table_name IN ('market_data', 'treasury_yields', 'economic_indicators', 'treasury_futures')
)
GROUP BY ALL
