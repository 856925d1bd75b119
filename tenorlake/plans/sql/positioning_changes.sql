-- Each position report with its changes and its net position's z-score over 52 reports.
SELECT *, long_positions - lag(long_positions) OVER w AS change_long,
  short_positions - lag(short_positions) OVER w AS change_short,
  net_positions - lag(net_positions) OVER w AS change_net,
  CASE WHEN count(*) OVER w = 52 AND min(net_positions) OVER w < max(net_positions) OVER w
    THEN (net_positions - avg(net_positions) OVER w) / stddev_samp(net_positions) OVER w
  END AS net_z_score
FROM position_reports
WINDOW w AS (PARTITION BY contract, category ORDER BY report_date ROWS 51 PRECEDING)
