"""Resample a table to calendar periods, either globally or per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.periods import period_label, period_number
from tenorlake.functions.values import all_not_null, finite_or_null
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.ranking import exact_median
from tenorlake.session import materialize

METHODS = ("count", "sum", "mean", "min", "max", "median", "std")
# Medians use a single-task sort for buckets up to this size, and a distributed sort above it.
MEDIAN_ROWS_PER_TASK = 1_000_000

_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "count": F.count,
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
}
_ZERO_WHEN_EMPTY = ("count", "sum")
_PERIODS_PER_BLOCK = 10_000


def resample(
    df: DataFrame,
    time: str,
    values: Sequence[str],
    frequencies: Sequence[str],
    *,
    keys: Sequence[str] = (),
    methods: Sequence[str] = METHODS,
    dense: bool = False,
    median_rows_per_task: int = MEDIAN_ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate to one row per ``frequency``, key and ``bucket``, in ``<value>_<method>`` columns.

    Rows with a null time or key are dropped, and non-finite values are ignored. A bucket with no
    finite values has a count and sum of 0 and null for the other statistics. With ``dense``, empty
    buckets between the first and last non-empty bucket are included. Medians are exact.

    The input is scanned once and grouped into *cells*: rows that share a bucket at every frequency.
    """
    bucket_keys = ["_period", "frequency", *keys]
    bucketed_df = df.filter(all_not_null(time, *keys)).select(
        *[period_number(time, freq).alias(f"_{freq}") for freq in frequencies],
        *keys,
        *[finite_or_null(value).alias(value) for value in values],
    )
    if "median" in methods:
        cells_df = materialize(_collect_cell_values(bucketed_df, values), "cells")
        stats_df = _with_medians(
            cells_df, bucket_keys, frequencies, values, median_rows_per_task
        )
    else:
        cells_df = _aggregate_cells(bucketed_df, values)
        cells_df = materialize(cells_df, "cells") if dense else cells_df
        stats_df = _roll_up_cells(
            _explode_frequencies(cells_df, frequencies), bucket_keys, values
        )
    if dense:
        stats_df = _build_period_spine(cells_df, keys, frequencies).join(
            stats_df, bucket_keys, "left"
        )

    def fill_empty_stat(name: str, method: str) -> Column:
        return (
            F.zeroifnull(name).alias(name)
            if method in _ZERO_WHEN_EMPTY
            else F.col(name)
        )

    labels = [
        F.when(F.col("frequency") == freq, period_label("_period", freq))
        for freq in frequencies
    ]
    return stats_df.select(
        "frequency",
        *keys,
        F.coalesce(*labels).alias("bucket"),
        *[
            fill_empty_stat(f"{value}_{method}", method)
            for value in values
            for method in methods
        ],
    )


def approximate_quantiles(
    df: DataFrame,
    time: str,
    value: str,
    frequency: str,
    keys: Sequence[str] = (),
    percentiles: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate quantiles (``p05``, ``p50``, ...) per non-empty bucket using fixed-size sketches."""
    quantiles = F.percentile_approx(
        value, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        df.filter(all_not_null(time, *keys, finite_or_null(value)))
        .groupBy(*keys, period_number(time, frequency).alias("_period"))
        .agg(F.count("*").alias("value_count"), quantiles.alias("_quantiles"))
        .select(
            *keys,
            period_label("_period", frequency).alias("bucket"),
            "value_count",
            *[
                F.col("_quantiles")[i].alias(f"p{p:02d}")
                for i, p in enumerate(percentiles)
            ],
        )
    )


def _explode_frequencies(df: DataFrame, frequencies: Sequence[str]) -> DataFrame:
    """Explode each row into one row per frequency, adding ``frequency`` and ``_period``."""
    periods = [
        F.struct(F.lit(freq).alias("frequency"), F.col(f"_{freq}").alias("_period"))
        for freq in frequencies
    ]
    return df.select("*", F.inline(F.array(*periods)))


def _collect_cell_values(bucketed_df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Collect each cell's values into arrays, with one row per input partition to bound their size."""
    cell_keys = [name for name in bucketed_df.columns if name not in values]
    grouped = bucketed_df.withColumn("_split", F.spark_partition_id()).groupBy(
        *cell_keys, "_split"
    )
    value_arrays = [F.collect_list(value).alias(value) for value in values]
    return grouped.agg(F.count("*").alias("_rows"), *value_arrays).drop("_split")


def _aggregate_cells(bucketed_df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Compute statistics per cell. The number of cells per key is bounded by the calendar."""
    cell_keys = [name for name in bucketed_df.columns if name not in values]
    return bucketed_df.groupBy(*cell_keys).agg(*_statistic_aggregates(values))


def _statistic_aggregates(values: Sequence[str]) -> list[Column]:
    return [
        agg_fn(v).alias(f"{v}_{method}")
        for v in values
        for method, agg_fn in _AGGREGATES.items()
    ]


def _roll_up_cells(
    cell_stats_df: DataFrame, bucket_keys: list[str], values: Sequence[str]
) -> DataFrame:
    """Merge per-cell statistics into per-bucket statistics.

    Cell means are shifted by their bucket minimum to keep precision for large, low-variance values.
    """
    offsets, agg_exprs = {}, []
    for value in values:
        count, total, mean, minimum, maximum, std = (
            F.col(f"{value}_{method}") for method in _AGGREGATES
        )
        offsets[f"_offset_{value}"] = mean - F.min(mean).over(
            Window.partitionBy(*bucket_keys)
        )
        offset = F.col(f"_offset_{value}")
        bucket_size = F.sum(count)
        ss_between = F.sum(count * offset**2) - F.try_divide(
            F.sum(count * offset) ** 2, bucket_size
        )
        ss_total = F.sum((count - 1) * F.zeroifnull(std) ** 2) + F.abs(ss_between)
        stats = (
            bucket_size,
            F.sum(total),
            F.try_divide(F.sum(total), bucket_size),
            F.min(minimum),
            F.max(maximum),
        )
        stats += (F.when(bucket_size > 1, F.sqrt(ss_total / (bucket_size - 1))),)
        agg_exprs += (
            stat.alias(f"{value}_{method}")
            for stat, method in zip(stats, _AGGREGATES, strict=True)
        )
    return cell_stats_df.withColumns(offsets).groupBy(*bucket_keys).agg(*agg_exprs)


def _with_medians(
    cells_df: DataFrame,
    bucket_keys: list[str],
    frequencies: Sequence[str],
    values: Sequence[str],
    max_rows_per_task: int,
) -> DataFrame:
    """Compute per-bucket statistics and exact medians from the materialized cell arrays."""
    exploded_df = _explode_frequencies(cells_df, frequencies)
    exploded_values = F.inline_outer(F.arrays_zip(*values))

    def aggregate_small_buckets(df: DataFrame) -> DataFrame:
        sorted_arrays = [
            F.sort_array(F.flatten(F.collect_list(v))).alias(v) for v in values
        ]
        arrays_df = (
            df.repartition(*bucket_keys).groupBy(*bucket_keys).agg(*sorted_arrays)
        )
        median_exprs = {
            f"{value}_median": _sorted_array_median(value) for value in values
        }
        values_df = arrays_df.withColumns(median_exprs).select(
            *bucket_keys, *median_exprs, exploded_values
        )
        return values_df.groupBy(*bucket_keys, *median_exprs).agg(
            *_statistic_aggregates(values)
        )

    # Column pruning means this reads only the cells' row counts, not their value arrays.
    bucket_sizes_df = exploded_df.groupBy(*bucket_keys).agg(
        F.sum("_rows").alias("_size")
    )
    large_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("_size") > max_rows_per_task), "crowded-buckets"
    )
    if large_buckets_df.isEmpty():
        return aggregate_small_buckets(exploded_df)

    values_df = cells_df.select(
        *cells_df.drop("_rows", *values).columns, exploded_values
    )
    cell_stats_df = _explode_frequencies(
        _aggregate_cells(values_df, values), frequencies
    )
    large_stats_df = _roll_up_cells(
        cell_stats_df.join(large_buckets_df, bucket_keys, "semi"), bucket_keys, values
    )
    large_rows_df = lookup_join(
        exploded_df, large_buckets_df, bucket_keys, "semi"
    ).select(*bucket_keys, exploded_values)
    for value in values:
        medians_df = exact_median(large_rows_df, bucket_keys, value, f"{value}_median")
        large_stats_df = large_stats_df.join(medians_df, bucket_keys, "left")
    return aggregate_small_buckets(
        lookup_join(exploded_df, large_buckets_df, bucket_keys, "anti")
    ).unionByName(large_stats_df)


def _sorted_array_median(array_col: str) -> Column:
    lower_idx = F.shiftright(F.size(array_col) - 1, 1)
    upper_idx = F.shiftright(F.size(array_col), 1)
    return F.get(array_col, lower_idx) / 2 + F.get(array_col, upper_idx) / 2


def _build_period_spine(
    cells_df: DataFrame, keys: Sequence[str], frequencies: Sequence[str]
) -> DataFrame:
    """Generate every period from each key's first to its last, in blocks to bound array size."""
    block_end = F.least(F.col("_block") + _PERIODS_PER_BLOCK - 1, F.col("_last"))
    return (
        _explode_frequencies(cells_df, frequencies)
        .groupBy("frequency", *keys)
        .agg(F.min("_period").alias("_first"), F.max("_period").alias("_last"))
        .withColumn(
            "_block",
            F.explode(F.sequence("_first", "_last", F.lit(_PERIODS_PER_BLOCK))),
        )
        .select(
            "frequency",
            *keys,
            F.explode(F.sequence("_block", block_end)).alias("_period"),
        )
    )
