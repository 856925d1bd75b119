-- Every valid landed economic release.
SELECT * EXCLUDE (fetched_at) FROM economic_batch
