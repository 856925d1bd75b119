-- Every valid landed market row.
SELECT * EXCLUDE (fetched_at) FROM market_batch
