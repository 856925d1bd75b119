"""Column expressions: text parsing, calendar periods, rate arithmetic and day counts."""
