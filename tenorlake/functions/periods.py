"""Calendar periods, computed independently of the session time zone.

A period has a *number*, which increments by one each period, and a *label*: the start of the hour
for hourly periods, or midnight on the last day for longer ones. Weeks end on Sunday.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.functions.values import ColumnOrName, as_column

FREQUENCIES = ("HOUR", "DAY", "WEEK", "MONTH", "QUARTER", "YEAR")
OPEN_END_DATE = date(9999, 12, 31)

_MONTHS_PER_PERIOD = {"MONTH": 1, "QUARTER": 3, "YEAR": 12}
# Day 0 of the epoch was a Thursday: three days after a Monday and three before a Sunday.
_EPOCH_WEEKDAY = 3


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Return a date literal. PySpark's built-in conversion fails for years before 1000."""
    return F.lit(value and value.isoformat()).cast("date")


def period_number(time_col: ColumnOrName, frequency: str) -> Column:
    """Return the number of the period containing a date or timestamp."""
    date_col = as_column(time_col).cast("date")
    if frequency == "HOUR":
        return F.unix_date(date_col) * 24 + F.hour(
            as_column(time_col).cast("timestamp_ntz")
        )
    if frequency == "DAY":
        return F.unix_date(date_col)
    if frequency == "WEEK":
        return F.floor((F.unix_date(date_col) + _EPOCH_WEEKDAY) / 7).cast("int")
    months_since_epoch = (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1
    return F.floor(months_since_epoch / _get_months_per_period(frequency)).cast("int")


def period_label(number: ColumnOrName, frequency: str) -> Column:
    """Return the label timestamp for a period number."""
    number = as_column(number)
    if frequency == "HOUR":
        return F.timestamp_add(
            "HOUR", number, timestamp_ntz_literal(datetime(1970, 1, 1))
        )
    if frequency == "DAY":
        last_day = F.date_from_unix_date(number)
    elif frequency == "WEEK":
        last_day = F.date_from_unix_date(number * 7 + _EPOCH_WEEKDAY)
    else:
        last_month = (number + 1) * _get_months_per_period(frequency) - 1
        last_day = F.last_day(F.add_months(F.lit(date(1970, 1, 1)), last_month))
    return last_day.cast("timestamp_ntz")


def _get_months_per_period(frequency: str) -> int:
    if frequency not in _MONTHS_PER_PERIOD:
        raise ValueError(f"Unknown frequency {frequency!r}; choose from {FREQUENCIES}.")
    return _MONTHS_PER_PERIOD[frequency]
