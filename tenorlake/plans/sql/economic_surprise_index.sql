-- The median z-score of first releases' changes among earlier ones, by category and month.
WITH firsts AS (
  FROM (SELECT * REPLACE (coalesce(category, 'UNCATEGORIZED') AS category) FROM economic_indicators)
  WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND realtime_start IS NOT NULL
    AND isfinite(value)
  QUALIFY row_number() OVER (
    PARTITION BY category, series_id, observation_date
    ORDER BY realtime_start, _loaded_at DESC, value DESC
  ) = 1
),
moves AS (
  SELECT *, round(value - lag(value) OVER (
      PARTITION BY category, series_id ORDER BY realtime_start, observation_date
    ), 8) AS move
  FROM firsts
),
surprises AS (
  SELECT *, CASE WHEN min(move) OVER w < max(move) OVER w
    THEN (move - avg(move) OVER w) / stddev_samp(move) OVER w END AS surprise
  FROM moves
  WINDOW w AS (
    PARTITION BY category, series_id ORDER BY realtime_start, observation_date
    ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
  )
)
SELECT category, last_day(realtime_start) AS month_end, count(*) AS release_count,
  count(surprise) AS scored_count, median(surprise) AS surprise_index
FROM surprises GROUP BY ALL
