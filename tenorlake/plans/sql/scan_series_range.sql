-- The landed observations of active series from 2024 through March 2025.
SELECT series_id, day AS date, value, fetched_at
FROM feed SEMI JOIN active_series USING (series_id)
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
