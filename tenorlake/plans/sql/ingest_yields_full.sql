-- Every landed curve point, with or without a yield.
SELECT * FROM curve_batch
