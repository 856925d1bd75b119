"""Deduplicate append-only tables to one row per key.

These operators use aggregates rather than ranking windows, so partial aggregation removes any
number of duplicates before the shuffle. A deduplicated series has at most one row per day. Its
size is thus bounded by the calendar, which keeps downstream per-series windows and model fits safe
at any table size. :func:`latest_values_partitioned` also limits the number of series per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.values import ColumnOrName, all_not_null, is_finite
from tenorlake.operators.lookup import SALT_BUCKETS
from tenorlake.operators.sizing import Workload


def greatest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns for each key. Nulls sort lowest."""
    max_struct = F.max(F.struct(*order_by)).alias("_best")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_best.*")


def latest_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *tie_breakers: ColumnOrName
) -> DataFrame:
    """Return the last-loaded finite value per non-null key, breaking ties by largest value."""
    valid_df = df.filter(all_not_null(*keys) & is_finite(value_col))
    return greatest_by(valid_df, keys, ["_loaded_at", value_col, *tie_breakers]).drop(
        "_loaded_at"
    )


def latest_values_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *tie_breakers: str,
    by: Sequence[str],
    workload: Workload | None = None,
    row_multiplier: int = 1,
) -> DataFrame:
    """Compute :func:`latest_values` in partitions of bounded size, ready for a window or join.

    Rows are repartitioned before sorting, since one input split may hold many millions. Most are
    shuffled once. Skewed groups are salted and pre-aggregated first, so that no single task
    receives all the duplicates of a series or a day.

    Args:
        by: The subset of ``keys`` to partition the output by.
        workload: The workload to size partitions for, by default that of ``df``. Use the same one
            for both sides of a join. Unless it comes from :meth:`Workload.grouped`, every group
            is treated as skewed.
        row_multiplier: How many copies of each row downstream steps hold.
    """
    workload = workload or Workload.grouped(df, by=by)
    order_by = ["_loaded_at", value_col, *tie_breakers]
    valid_df = df.filter(all_not_null(*keys) & is_finite(value_col)).select(
        *keys, *order_by
    )
    salted_df = valid_df.filter(workload.may_be_busy()).withColumn(
        "_salt", F.spark_partition_id() % SALT_BUCKETS
    )
    pre_agg_df = greatest_by(
        salted_df.repartition(workload.tasks(), *keys, "_salt"),
        [*keys, "_salt"],
        order_by,
    )
    combined_df = valid_df.filter(~workload.may_be_busy()).unionByName(
        pre_agg_df.drop("_salt")
    )
    return greatest_by(
        combined_df.repartition(workload.tasks(row_multiplier), *by), keys, order_by
    ).drop("_loaded_at")


def pivot_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`latest_values` and pivot the result in a single shuffle.

    ``columns`` maps each output column to a value of ``pivot_col``. Every key with a finite value
    gets a row, even if none of its pivot values is requested.
    """
    versioned_value = F.struct("_loaded_at", value_col)
    pivot_exprs = [
        F.max(F.when(F.col(pivot_col) == pivot_value, versioned_value))[
            value_col
        ].alias(name)
        for name, pivot_value in columns.items()
    ]
    return (
        df.filter(all_not_null(*keys, pivot_col) & is_finite(value_col))
        .groupBy(*keys)
        .agg(*pivot_exprs)
    )
