"""Parse and filter landed data, whose fields all arrive as strings."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.parsing import decimal_number, real_day
from tenorlake.functions.periods import date_literal
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.projection import with_columns_once

MIN_DATE = date(1800, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """The inclusive date range of a load. Defaults to all history through today."""

    start: date = MIN_DATE
    end: date = field(default_factory=date.today)

    def holds(self, date_column: str) -> Column:
        """Return true where the date falls within the range."""
        return F.col(date_column).between(
            date_literal(self.start), date_literal(self.end)
        )


def parse_landed(landed: DataFrame) -> DataFrame:
    """Parse landed strings into typed columns without dropping any rows.

    Non-numeric values become null. A missing ``realtime_start`` defaults to the observation date,
    and a missing ``realtime_end`` to ``realtime_start``. ``bad_date`` and ``bad_release`` flag
    invalid observation and realtime dates, which mean the provider's response cannot be trusted.
    Rows with an ``error`` from a failed request are also flagged as ``bad_date``.
    """
    missing_columns = sorted(
        {"realtime_start", "realtime_end", "error"} - set(landed.columns)
    )
    landed = landed.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    typed_columns = {
        "_day": real_day("date"),
        "_number": decimal_number("value"),
        "_start": real_day("realtime_start"),
        "_end": real_day("realtime_end"),
    }

    def is_malformed(raw_column: str, parsed_column: str) -> Column:
        return F.isnotnull(raw_column) & F.isnull(parsed_column)

    output_columns = {
        "date": F.col("_day"),
        "value": F.col("_number"),
        "realtime_start": F.coalesce("_start", "_day"),
        "realtime_end": F.coalesce("_end", "_start", "_day"),
        "bad_date": is_malformed("date", "_day") | F.isnotnull("error"),
        "bad_release": is_malformed("realtime_start", "_start")
        | is_malformed("realtime_end", "_end"),
    }
    return (
        with_columns_once(landed, typed_columns)
        .withColumns(output_columns)
        .drop(*typed_columns, "error")
    )


def scan_observations(
    landed: DataFrame, series: DataFrame, days: DateRange
) -> DataFrame:
    """Return observations for the given series and date range, leaving values unparsed."""
    projected = landed.select("series_id", "date", "value", "fetched_at")
    observations = with_columns_once(projected, {"date": real_day("date")})
    return lookup_join(
        observations.filter(days.holds("date")), series, ["series_id"], "semi"
    )


def scan_releases(
    landed: DataFrame, start: date, as_of: date | None = None
) -> DataFrame:
    """Return all releases of observations dated on or after ``start``, leaving values unparsed.

    If ``as_of`` is given, keep only rows observed and released by that date. This includes every
    release known at the time, not only the latest.
    """
    date_columns = {
        "observation_date": real_day("date"),
        "realtime_start": real_day("realtime_start"),
    }
    releases = (
        with_columns_once(landed.filter(F.isnotnull("realtime_start")), date_columns)
        .filter(F.isnotnull("realtime_start") & (F.col("observation_date") >= start))
        .select("series_id", "observation_date", "realtime_start", "value")
    )
    if as_of is None:
        return releases
    return releases.filter(F.greatest("observation_date", "realtime_start") <= as_of)
