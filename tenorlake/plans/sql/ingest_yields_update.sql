-- The curve rows dated after everything stored for their curve and tenor.
SELECT * FROM new_curve_rows
