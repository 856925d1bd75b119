-- The market table after merging the feed into it by series and date.
SELECT * EXCLUDE (fetched_at),
  CASE WHEN EXISTS (SELECT 1 FROM market_data m WHERE m.series_id = b.series_id AND m.date = b.date)
    THEN 'REPLACED' ELSE 'INSERTED' END AS merge_action
FROM market_batch b
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, value DESC) = 1
UNION ALL
SELECT *, 'KEPT' FROM market_data ANTI JOIN market_batch USING (series_id, date)
