-- Four rows for each dated futures session, one per price.
SELECT date, contract_code, contract_month, measure,
  CASE WHEN NOT isnan(quote) THEN quote END AS value
FROM treasury_futures UNPIVOT INCLUDE NULLS (quote FOR measure IN (open, high, low, settlement))
WHERE date IS NOT NULL
