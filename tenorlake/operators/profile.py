"""Column profiling for any table: ranges, pick lists, roles and distinct counts.

Each profile aggregates all columns in one pass and reshapes the result to one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tenorlake.functions.parsing import real_time
from tenorlake.functions.values import ColumnOrName, replace_nan_with_null
from tenorlake.session import create_small_df

PICK_LIST_SIZE = 20
# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class ColumnKinds:
    """Column names grouped by data type. ``labels`` holds the string and boolean columns."""

    numbers: list[str]
    times: list[str]
    texts: list[str]
    labels: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> ColumnKinds:
        """Classify the columns of ``df`` by data type."""

        def columns_of_type(*dtypes: type) -> list[str]:
            return [
                field.name for field in df.schema if isinstance(field.dataType, dtypes)
            ]

        return cls(
            numbers=columns_of_type(NumericType),
            times=columns_of_type(DateType, TimestampType, TimestampNTZType),
            texts=columns_of_type(StringType),
            labels=columns_of_type(StringType, BooleanType),
        )


def column_ranges(df: DataFrame) -> DataFrame:
    """Return the min and max of each non-empty numeric or time column, with times cast to dates."""
    kinds = ColumnKinds.of(df)
    null = F.lit(None)
    numeric_aggs = {
        c: [F.lit("NUMERIC"), F.min(c), F.max(c), null, null] for c in kinds.numbers
    }
    time_aggs = {
        c: [F.lit("TIME"), null, null, F.min(c), F.max(c)] for c in kinds.times
    }
    return _aggregate_per_column(
        df,
        numeric_aggs | time_aggs,
        "column_kind string, min_number double, max_number double, min_date date, max_date date",
    ).filter(F.isnotnull("min_number") | F.isnotnull("min_date"))


def pick_lists(df: DataFrame, size: int = PICK_LIST_SIZE) -> DataFrame:
    """Return value counts for string and boolean columns with at most ``size`` distinct values.

    For a high-cardinality column, Spark keeps only the first few values per partition, which is
    enough to exclude it. Identifiers and free text therefore never accumulate in a single task.
    """
    label_cols = ColumnKinds.of(df).labels
    if not label_cols:
        return create_small_df(
            df.sparkSession, [], "column_name string, value string, row_count long"
        )
    column_window = Window.partitionBy("column_name")
    return (
        df.select(*[F.col(name).cast("string") for name in label_cols])
        .unpivot([], label_cols, "column_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("_rank", F.row_number().over(column_window.orderBy("value")))
        .filter(F.col("_rank") <= size + 1)
        .withColumn("_values", F.max("_rank").over(column_window))
        .filter(F.col("_values") <= size)
        .drop("_rank", "_values")
    )


def column_roles(df: DataFrame) -> DataFrame:
    """Identify the columns that can serve as a time axis, measure or grouping key.

    A string column is a valid time axis if any value parses as a timestamp, so this is a full scan.
    """
    kinds = ColumnKinds.of(df)

    def has_time_values(name: str) -> Column:
        if name in kinds.texts:
            return F.count(real_time(name)) > 0
        return F.count(name if name in kinds.times else F.lit(None)) > 0

    roles = {
        name: [
            has_time_values(name),
            F.lit(name in kinds.numbers),
            F.lit(name in kinds.texts),
        ]
        for name in df.columns
    }
    return _aggregate_per_column(
        df, roles, "is_time boolean, is_measure boolean, is_group_key boolean"
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def estimate_distinct(name: str) -> Column:
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    counts = {name: [F.count(name), estimate_distinct(name)] for name in df.columns}
    return _aggregate_per_column(
        df, counts, "value_count bigint, distinct_estimate bigint"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts = {name: [F.count("*") - F.count(name)] for name in df.columns}
    return _aggregate_per_column(df, counts, "null_count bigint")


def count_and_date_range(date_col: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``first_date`` and ``last_date``."""
    return [
        F.count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    ]


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, list[Column]], fields_ddl: str
) -> DataFrame:
    """Return one row of aggregates per column, typed by ``fields_ddl``. NaN is treated as null."""
    ddl = f"column_name string, {fields_ddl}"
    if not aggregates:
        return create_small_df(df.sparkSession, [], ddl)
    row_type = StructType.fromDDL(ddl)
    row_structs = [
        F.struct(F.lit(name), *exprs).cast(row_type)
        for name, exprs in aggregates.items()
    ]
    return (
        replace_nan_with_null(df)
        .agg(F.array(*row_structs).alias("rows"))
        .select(F.inline("rows"))
    )
