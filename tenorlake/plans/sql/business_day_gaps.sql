-- The business days that lie between consecutive observed days of a series.
SELECT series_id, min(b.date) AS gap_start, max(b.date) AS gap_end, count(*)::INT AS missing_days
FROM (
  SELECT series_id, date, lag(date) OVER (PARTITION BY series_id ORDER BY date) AS previous
  FROM latest_market WHERE year(date) BETWEEN 2000 AND 2030
) m
JOIN business_days b ON b.date > m.previous AND b.date < m.date
GROUP BY series_id, m.date
