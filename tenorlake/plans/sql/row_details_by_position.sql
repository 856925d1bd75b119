-- The fields of the landed rows at five positions of each series.
SELECT series_id, row_position, column_name, column_value
FROM (
  SELECT series_id, date, value, realtime_start, realtime_end,
    strftime(f.fetched_at, '%Y-%m-%d %H:%M:%S') AS fetched_at,
    row_number() OVER (
      PARTITION BY series_id
      ORDER BY day, f.fetched_at, value NULLS FIRST, realtime_start NULLS FIRST,
        realtime_end NULLS FIRST
    ) - 1 AS row_position
  FROM feed f WHERE day IS NOT NULL
  QUALIFY row_position IN (0, 1, 10, 100, 1000)
) UNPIVOT INCLUDE NULLS (
  column_value FOR column_name IN (date, value, realtime_start, realtime_end, fetched_at)
)
