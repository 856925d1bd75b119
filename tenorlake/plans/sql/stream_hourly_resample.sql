-- The landed rows and numbers of each series in each hour of fetching.
SELECT series_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS row_count,
  count(number) AS value_count, avg(number) AS value_mean, min(number) AS value_min,
  max(number) AS value_max
FROM feed GROUP BY ALL
