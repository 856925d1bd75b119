"""Reshape tables for charts and row detail views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.parsing import real_day, real_time, parse_timestamp
from tenorlake.functions.values import replace_nan_with_null
from tenorlake.operators.profile import ColumnKinds
from tenorlake.operators.projection import with_columns_once


def with_time_axis(df: DataFrame, column: str, days_only: bool = False) -> DataFrame:
    """Keep rows with a valid date or timestamp in ``column``, parsing it if it is a string."""
    if column in ColumnKinds.of(df).texts:
        parsed_time = (
            real_day(column) if days_only else real_time(column, fractions=True)
        )
        df = with_columns_once(df, {column: parsed_time})
    return df.filter(F.isnotnull(column))


def with_parsed_time(df: DataFrame, column: str, formats: Sequence[str]) -> DataFrame:
    """Parse ``column`` with the first matching timestamp format, dropping unparseable rows.

    Adds the matching ``time_format`` and the ``parsed_time``.
    """
    if not formats:
        raise ValueError("Give at least one time format.")
    parse_attempts = F.array(
        *(parse_timestamp(column, time_format) for time_format in formats)
    )
    parsed_times = [F.col("_attempts")[i] for i in range(len(formats))]
    matched_formats = [
        F.when(ts.isNotNull(), fmt)
        for ts, fmt in zip(parsed_times, formats, strict=True)
    ]
    return (
        with_columns_once(df, {"_attempts": parse_attempts})
        .withColumns(
            {
                "time_format": F.coalesce(*matched_formats),
                "parsed_time": F.coalesce(*parsed_times),
            }
        )
        .filter(F.isnotnull("parsed_time"))
        .drop("_attempts")
    )


def unpivot_measures(
    df: DataFrame, time_col: str, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot rows with a valid time to long format, with one series per ``measure`` and key."""
    time_series_df = replace_nan_with_null(with_time_axis(df, time_col))
    return time_series_df.unpivot([time_col, *keys], list(measures), "measure", "value")


def column_value_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot all non-key columns into ``column_name`` and ``column_value`` rows.

    Values are cast to strings, and timestamps are truncated to whole seconds.
    """
    time_cols = ColumnKinds.of(df).times
    value_cols = [name for name in df.columns if name not in keys]

    def cast_to_string(name: str) -> Column:
        string_col = F.col(name).cast("string")
        return (
            F.substring_index(string_col, ".", 1) if name in time_cols else string_col
        ).alias(name)

    return df.select(*keys, *map(cast_to_string, value_cols)).unpivot(
        list(keys), value_cols, "column_name", "column_value"
    )
