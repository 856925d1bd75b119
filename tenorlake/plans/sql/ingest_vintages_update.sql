-- The economic releases that are not stored yet, once each.
SELECT * FROM new_economic_rows
