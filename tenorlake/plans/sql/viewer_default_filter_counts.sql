-- Row counts under the widest filters, which reject only the nulls of their columns.
WITH columns AS (
  SELECT table_name, column_name,
    count(text) > 0 AND (kind <> 'VARCHAR' OR count(DISTINCT text) <= 20) AS filtered
  FROM cells WHERE table_name IN ('market_data', 'treasury_yields', 'economic_indicators')
  GROUP BY table_name, column_name, kind
),
judged AS (
  SELECT table_name, count(*) FILTER (filtered) AS filters,
    bool_and(text IS NOT NULL OR NOT filtered) AS passes, bool_and(text IS NOT NULL) AS complete
  FROM cells JOIN columns USING (table_name, column_name) GROUP BY table_name, row_id
)
SELECT table_name, filters::INT AS filter_count, count(*) AS total_rows,
  count(*) FILTER (passes) AS filtered_rows, count(*) FILTER (complete) AS complete_rows
FROM judged GROUP BY ALL
