-- The outcome of an update for every active series.
WITH added AS (
  SELECT 'MARKET' AS feed, series_id FROM new_market_rows
  UNION ALL SELECT 'CURVE', series_id FROM new_curve_rows
  UNION ALL SELECT 'ECONOMIC', series_id FROM new_economic_rows
),
counted AS (
  SELECT s.feed, series_id,
    (SELECT count(*) FROM fetched f WHERE f.feed = s.feed AND f.series_id = s.series_id)
      AS rows_fetched,
    (SELECT count(*) FROM fetched f WHERE f.feed = s.feed AND f.series_id = s.series_id
      AND (f.feed = 'CURVE' OR number IS NOT NULL)) AS rows_valid,
    (SELECT count(*) FROM added a WHERE a.feed = s.feed AND a.series_id = s.series_id) AS rows_new
  FROM active_series s WHERE NOT corrupt
)
SELECT feed, series_id,
  CASE 0 WHEN rows_fetched THEN 'NO_DATA' WHEN rows_valid THEN 'NOTHING_VALID'
    WHEN rows_new THEN 'NOTHING_NEW' ELSE 'INSERTED' END AS outcome,
  rows_fetched, rows_valid, rows_new
FROM counted
UNION ALL
SELECT feed, series_id, 'ERROR', NULL, NULL, NULL FROM active_series WHERE corrupt
