-- The runs of quoted days with the ten-year yield below the two-year yield.
WITH quoted AS (
  SELECT curve_type, date, l.yield - s.yield AS slope,
    row_number() OVER (PARTITION BY curve_type ORDER BY date) AS day_no,
    max(date) OVER (PARTITION BY curve_type) AS last_quoted
  FROM latest_yields s JOIN latest_yields l USING (curve_type, date)
  WHERE s.tenor = '2Y' AND l.tenor = '10Y'
),
inverted AS (
  SELECT *, day_no - row_number() OVER (PARTITION BY curve_type ORDER BY date) AS run
  FROM quoted WHERE slope < 0
)
SELECT curve_type, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
  round(min(10000 * slope), 6) AS deepest_bp, end_date = last_quoted AS is_ongoing
FROM inverted GROUP BY curve_type, run, last_quoted
