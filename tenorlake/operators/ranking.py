"""Exact row positions and medians for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.rates import clip
from tenorlake.functions.values import ColumnOrName, as_column
from tenorlake.operators.lookup import lookup_join
from tenorlake.session import materialize

# Quantiles bracketing the median, and an accuracy that caps rank error at a tenth of the margin.
_MEDIAN_BRACKET_ARGS = ([0.49, 0.51], 1000)


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: ColumnOrName | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A plain ranking window sorts a whole group in one task. This range-partitions the data instead,
    and offsets a row's position within its partition by the group's row count in earlier ones.
    The partitions are materialized, since a retry might sample different range boundaries.

    Keys must not be null. A row with a ``weight_col`` of n spans n consecutive positions and is
    assigned the first.
    """
    weight = F.lit(1) if weight_col is None else as_column(weight_col)
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_rows"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    partition_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, [*keys, "_slice"])
        .withColumn(
            "position", F.col("_offset") + F.sum(weight).over(partition_window) - weight
        )
        .drop("_slice", "_offset")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, distributed across tasks.

    Approximate percentiles first bracket the median. Clipping values to that range preserves the
    median, so only the roughly 2% of values inside it need to be shuffled and sorted.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.percentile_approx(value_col, *_MEDIAN_BRACKET_ARGS).alias("_ends")
    )
    value_counts_df = (
        lookup_join(non_null_df, materialize(bounds_df, "brackets"), keys)
        .groupBy(
            *keys,
            clip(F.col(value_col), F.col("_ends")[0], F.col("_ends")[1]).alias(
                value_col
            ),
        )
        .agg(F.count("*").alias("_copies"))
    )
    is_lower_median = _covers_position(F.floor((F.col("group_size") - 1) / 2))
    is_upper_median = _covers_position(F.floor(F.col("group_size") / 2))
    middle_df = with_positions(value_counts_df, keys, [value_col], "_copies").filter(
        is_lower_median | is_upper_median
    )
    return middle_df.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def rows_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    then_by: Sequence[str],
    positions: Sequence[int],
) -> DataFrame:
    """Return the rows at ``positions`` in each group, ordered by ``date_col`` and ``then_by``.

    Daily row counts identify the dates containing a requested position, so only those are sorted.
    The result has the key columns, the sort columns and ``row_position``. Nulls sort first.
    """
    target_positions = F.array(
        *[F.lit(position).cast("long") for position in sorted(set(positions))]
    )
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    date_offset = F.col("_first")
    target_dates_df = (
        df.groupBy(*keys, date_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_first", F.sum("_rows").over(date_window) - F.col("_rows"))
        .filter(
            F.exists(
                target_positions,
                lambda pos: (pos >= date_offset) & (pos < date_offset + F.col("_rows")),
            )
        )
    )
    candidates_df = (
        lookup_join(df, materialize(target_dates_df, "wanted-days"), [*keys, date_col])
        .groupBy(*keys, date_col, *then_by, "_first")
        .agg(F.count("*").alias("_copies"))
    )
    return (
        with_positions(candidates_df, [*keys, date_col], then_by, "_copies")
        .withColumn("row_position", F.explode(target_positions))
        .filter(_covers_position(F.col("row_position") - date_offset))
        .select(*keys, "row_position", date_col, *then_by)
    )


def _covers_position(position: Column) -> Column:
    """Check whether ``position`` falls within the range spanned by a weighted row."""
    return position.between(F.col("position"), F.col("position") + F.col("_copies") - 1)
