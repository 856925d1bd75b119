-- Which columns hold times, numbers or text.
SELECT table_name, column_name,
  bool_or(CASE kind
    WHEN 'VARCHAR'
      THEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
      AND TRY_CAST(text[:10] AS DATE) IS NOT NULL
    ELSE kind IN ('DATE', 'TIMESTAMP') AND text IS NOT NULL
  END) AS is_time,
  kind IN ('DOUBLE', 'BIGINT') AS is_measure, kind = 'VARCHAR' AS is_group_key
FROM cells WHERE table_name IN ('series_feed', 'market_data', 'treasury_futures', 'swaption_vols')
GROUP BY table_name, column_name, kind
