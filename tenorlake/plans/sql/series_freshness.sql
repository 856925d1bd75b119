-- When each market series last arrived, and for how many observations it has not moved.
SELECT series_id, max(date) AS last_date, median(gap) AS usual_gap_days,
  count(*) FILTER (flat_from_here) AS unchanged_count,
  coalesce(DATE '2024-12-31' - last_date > 3 * coalesce(usual_gap_days, 7) + 2,
    series_id NOT IN (SELECT series_id FROM latest_market)) AS is_overdue,
  unchanged_count >= 10 AS is_frozen
FROM (SELECT DISTINCT series_id FROM market_data WHERE series_id IS NOT NULL)
LEFT JOIN (
  SELECT *, lag(date) OVER w - date AS gap, min(value) OVER w = max(value) OVER w AS flat_from_here
  FROM latest_market WHERE date <= DATE '2024-12-31'
  WINDOW w AS (PARTITION BY series_id ORDER BY date DESC)
) USING (series_id)
GROUP BY series_id
