-- The market rows dated after everything stored for their series.
SELECT * FROM new_market_rows
