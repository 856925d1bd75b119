-- Momentum over three horizons and Bollinger bands of every curve point.
SELECT curve_type, tenor, date, yield,
  round(10000 * (yield - lag(yield, 63) OVER w), 6) AS momentum_3m_bp,
  round(10000 * (yield - lag(yield, 126) OVER w), 6) AS momentum_6m_bp,
  round(10000 * (yield - lag(yield, 252) OVER w), 6) AS momentum_12m_bp,
  CASE count(*) OVER w WHEN 20 THEN avg(yield) OVER w - 2 * stddev(yield) OVER w END AS band_low,
  CASE count(*) OVER w WHEN 20 THEN avg(yield) OVER w + 2 * stddev(yield) OVER w END AS band_high
FROM latest_yields WINDOW w AS (PARTITION BY curve_type, tenor ORDER BY date ROWS 19 PRECEDING)
