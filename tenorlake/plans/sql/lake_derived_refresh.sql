-- The size and means of each derived history, when made from all source rows at once.
SELECT table_name, entity, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
  avg(value) AS mean_value, avg(score) AS mean_score
FROM (
  SELECT 'calculated_spreads', curve_type, date, spread_value, z_score_60d
  FROM @build_calculated_spreads
  UNION ALL
  SELECT 'realized_volatility', instrument, date, coalesce(realized_vol, realized_vol_bp), NULL
  FROM @realized_volatility
  UNION ALL
  SELECT 'cftc_positioning', contract, report_date, net_positions, net_z_score
  FROM @positioning_changes
) AS derived(table_name, entity, date, value, score)
GROUP BY ALL
