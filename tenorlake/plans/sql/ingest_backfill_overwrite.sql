-- The market table after reloading the last quarter of 2024.
WITH batch AS (
  SELECT * EXCLUDE (fetched_at) FROM market_batch
  WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
)
SELECT * FROM batch
UNION ALL
SELECT * FROM market_data
WHERE (date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
  AND series_id IN (SELECT series_id FROM batch)) IS NOT TRUE
