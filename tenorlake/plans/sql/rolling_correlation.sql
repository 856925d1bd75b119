-- Correlation and beta of each series' last 60 changes against its benchmark's.
WITH changes AS (
  SELECT p.series_id, benchmark_id, own.date, round(own.value - lag(own.value) OVER w, 8) AS y,
    round(other.value - lag(other.value) OVER w, 8) AS x
  FROM (
    SELECT DISTINCT series_id, benchmark_id FROM series_catalog WHERE active AND feed = 'MARKET'
  ) p
  JOIN latest_market own ON own.series_id = p.series_id
  JOIN latest_market other ON other.series_id = benchmark_id AND other.date = own.date
  WINDOW w AS (PARTITION BY p.series_id, benchmark_id ORDER BY own.date)
)
SELECT series_id, benchmark_id, date,
  CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
    THEN corr(y, x) OVER w END AS correlation,
  CASE WHEN min(x) OVER w < max(x) OVER w
    THEN covar_pop(y, x) OVER w / var_pop(x) OVER w END AS beta
FROM changes
WINDOW w AS (PARTITION BY series_id, benchmark_id ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(x) OVER w = 60
