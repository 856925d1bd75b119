-- The providers file as a typed table.
SELECT fields[1] AS source_code, fields[2] AS source_name, fields[3] AS source_type,
  CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN TRY_CAST(fields[4] AS INT) END
    AS reliability_tier,
  fields[5] AS api_endpoint, fields[6] AS contact_info,
  CASE lower(fields[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM csv_rows WHERE file_name = 'sources.csv'
