-- What two update runs store, each of which sees only the feed rows fetched before it.
WITH seen AS (
  SELECT *, coalesce(released, day) AS published,
    CASE WHEN s.feed = 'CURVE' AND tenor || curve_type IS NOT NULL
      THEN [curve_type, tenor] ELSE [series_id] END AS resumes_by
  FROM feed JOIN active_series s USING (series_id)
  JOIN unnest([TIMESTAMP '2025-02-01', TIMESTAMP '2025-04-05']) AS runs(run) ON fetched_at < run
  QUALIFY NOT bool_or(bad_date OR (s.feed = 'ECONOMIC' AND bad_release))
    OVER (PARTITION BY run, s.feed, series_id)
),
valid AS (
  FROM seen s
  WHERE day BETWEEN DATE '1800-01-01' AND run AND (s.feed = 'CURVE' OR number IS NOT NULL)
    AND (s.feed <> 'ECONOMIC' OR published <= run)
)
SELECT v.feed, series_id, day AS date, if(v.feed = 'CURVE', number / 100, number) AS value,
  NULL::DATE AS realtime_start, NULL::DATE AS realtime_end, run AS _loaded_at
FROM valid v
WHERE v.feed <> 'ECONOMIC' AND NOT EXISTS (
  FROM valid e
  WHERE e.run < v.run AND e.feed = v.feed AND e.resumes_by = v.resumes_by AND e.day >= v.day
)
UNION ALL
SELECT v.feed, series_id, day, number, published, coalesce(valid_until, published), run
FROM valid v WHERE v.feed = 'ECONOMIC'
QUALIFY row_number() OVER (
  PARTITION BY series_id, day, published
  ORDER BY run, fetched_at DESC, number DESC, coalesce(valid_until, published) DESC
) = 1
