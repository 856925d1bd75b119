"""DataFrame operators that work on any table, given its key, time and value columns."""
