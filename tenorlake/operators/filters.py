"""Table viewer filters: pick lists, numeric ranges and date ranges.

Every filter rejects null and NaN, and compares a plain column with literals so that the predicate
is pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.values import all_of, all_not_null, replace_nan_with_null
from tenorlake.operators.profile import column_ranges, pick_lists
from tenorlake.session import concurrently


@dataclass(frozen=True)
class OneOf:
    """Matches rows where ``column`` is in ``values``. An empty list matches no rows."""

    column: str
    values: Sequence[str]

    def condition(self) -> Column:
        """Return the filter as a Spark predicate."""
        return F.col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class NumberRange:
    """Matches numbers between ``low`` and ``high``, inclusive."""

    column: str
    low: float
    high: float

    def condition(self) -> Column:
        """Return the filter as a Spark predicate."""
        return F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class DayRange:
    """Matches dates and timestamps between the dates ``first`` and ``last``, inclusive.

    If ``whole_last_day`` is False, timestamps after 00:00 on the last day are excluded.
    """

    column: str
    first: date
    last: date
    whole_last_day: bool = True

    def condition(self) -> Column:
        """Return the filter as a Spark predicate."""
        time_col = F.col(self.column)
        if self.whole_last_day:
            return (time_col >= self.first) & (
                time_col < F.date_add(F.lit(self.last), 1)
            )
        return time_col.between(self.first, self.last)


Filter = OneOf | NumberRange | DayRange


def apply_filters(
    df: DataFrame,
    filters: Sequence[Filter] = (),
    columns: Sequence[str] | None = None,
    hide_incomplete: bool = False,
) -> DataFrame:
    """Apply all filters and select ``columns``, optionally dropping rows that contain nulls."""
    filtered_df = df.filter(all_of(f.condition() for f in filters)).select(
        *(columns or df.columns)
    )
    return filtered_df.dropna() if hide_incomplete else filtered_df


def default_filters(df: DataFrame) -> list[Filter]:
    """Build a filter covering the full range or pick list of each filterable column.

    Only the column profiles are collected to the driver, at most twenty rows per column.
    """
    range_rows, pick_list_rows = concurrently(
        df.sparkSession,
        lambda profile_fn: profile_fn(df).collect(),
        [column_ranges, pick_lists],
    )
    filters: list[Filter] = [
        (
            NumberRange(row.column_name, row.min_number, row.max_number)
            if row.column_kind == "NUMERIC"
            else DayRange(row.column_name, row.min_date, row.max_date)
        )
        for row in range_rows
    ]
    for name in sorted({row.column_name for row in pick_list_rows}):
        filters.append(
            OneOf(
                name,
                sorted(row.value for row in pick_list_rows if row.column_name == name),
            )
        )
    return filters


def filter_counts(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Count total rows, matching rows and matching rows without nulls in a single pass."""
    predicate = all_of(f.condition() for f in filters)
    return replace_nan_with_null(df).agg(
        F.lit(len(filters)).alias("filter_count"),
        F.count("*").alias("total_rows"),
        F.count_if(predicate).alias("filtered_rows"),
        F.count_if(predicate & all_not_null(*df.columns)).alias("complete_rows"),
    )
