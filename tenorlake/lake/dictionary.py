"""Data dictionary: metadata and statistics for tables and columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.functions.periods import timestamp_ntz_literal
from tenorlake.lake.layout import Layout
from tenorlake.lake.spec import TableSpec
from tenorlake.lake.store import Lake
from tenorlake.lake.table import Table
from tenorlake.operators.conform import union_by_name
from tenorlake.operators.profile import null_counts, count_and_date_range
from tenorlake.session import create_small_df

TABLE_DICTIONARY = "meta.table_metadata"
COLUMN_DICTIONARY = "meta.column_metadata"

# Standard SQL type names, where they differ from Spark's.
_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_TABLE_STATS_SCHEMA = (
    "table_name string, row_count bigint, first_date date, last_date date"
)
_NULL_COUNT_SCHEMA = "table_name string, column_name string, null_count bigint"


def describe_tables(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row per table with its declared grain, time, revision and partition columns."""
    rows = [
        (
            spec.layer,
            spec.name,
            spec.description,
            spec.grain,
            spec.time_column,
            bool(spec.revision_columns),
            *(spec.revision_columns or (None, None)),
            spec.partition_column,
        )
        for spec in specs
    ]
    return create_small_df(
        spark,
        rows,
        "schema_name string, table_name string, description string, temporal_grain string, "
        "primary_date_column string, has_revisions boolean, revision_start_column string, "
        "revision_end_column string, partition_column string",
    )


def describe_columns(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row per column with its data type, description and role flags."""
    rows = [
        (
            spec.layer,
            spec.name,
            field.name,
            _SQL_TYPES.get(
                field.dataType.simpleString(), field.dataType.simpleString().upper()
            ),
            field.metadata["comment"],
            field.name == spec.time_column,
            field.name in spec.revision_columns,
            field.name.startswith("_"),
            field.name == spec.partition_column,
        )
        for spec in specs
        for field in spec.schema
    ]
    return create_small_df(
        spark,
        rows,
        "schema_name string, table_name string, column_name string, data_type string, "
        "description string, is_primary_date boolean, is_revision_timestamp boolean, "
        "is_system_metadata boolean, is_partition_key boolean",
    )


def with_table_stats(
    entries_df: DataFrame, tables: Mapping[TableSpec, DataFrame | Table]
) -> DataFrame:
    """Join row counts and date ranges on ``table_name``; null for tables not in ``tables``."""

    def compute_stats(spec: TableSpec, data: DataFrame | Table) -> DataFrame:
        date_col = spec.time_column or F.lit(None).cast("date")
        if isinstance(data, Table):
            return data.extent(date_col).withColumn("table_name", F.lit(spec.name))
        return data.groupBy(F.lit(spec.name).alias("table_name")).agg(
            *count_and_date_range(date_col)
        )

    empty_df = create_small_df(entries_df.sparkSession, [], _TABLE_STATS_SCHEMA)
    stats_df = union_by_name(
        [empty_df, *(compute_stats(*item) for item in tables.items())]
    )
    default_count = F.when(F.col("table_name").isin([spec.name for spec in tables]), 0)
    joined_df = entries_df.join(stats_df, "table_name", "left")
    return joined_df.withColumn("row_count", F.coalesce("row_count", default_count))


def upsert_table_metadata(
    lake: Lake,
    specs: Iterable[TableSpec],
    tables: Mapping[TableSpec, DataFrame | Table],
    run_at: datetime,
) -> DataFrame:
    """Upsert table dictionary entries, with row counts and date ranges for ``tables``."""
    entries_df = with_table_stats(describe_tables(lake.spark, specs), tables)
    return _upsert_entries(lake, TABLE_DICTIONARY, entries_df, ["table_name"], run_at)


def upsert_column_metadata(
    lake: Lake,
    specs: Iterable[TableSpec],
    tables: Mapping[TableSpec, DataFrame],
    run_at: datetime,
) -> DataFrame:
    """Upsert column dictionary entries, with null counts for ``tables``."""
    keys = ["table_name", "column_name"]
    count_dfs = [create_small_df(lake.spark, [], _NULL_COUNT_SCHEMA)]
    for spec, df in tables.items():
        count_dfs.append(null_counts(df).withColumn("table_name", F.lit(spec.name)))
    entries_df = describe_columns(lake.spark, specs).join(
        union_by_name(count_dfs), keys, "left"
    )
    return _upsert_entries(lake, COLUMN_DICTIONARY, entries_df, keys, run_at)


def _upsert_entries(
    lake: Lake, name: str, entries_df: DataFrame, keys: list[str], run_at: datetime
) -> DataFrame:
    """Upsert dictionary entries, preserving ``created_at`` for existing keys."""
    updates_df = entries_df.withColumns(
        {
            "created_at": timestamp_ntz_literal(run_at),
            "updated_at": timestamp_ntz_literal(run_at),
        }
    )
    table = lake.ensure(name, updates_df.schema, Layout(cluster_by=("table_name",)))
    existing_df = table.read().select(
        *keys, F.col("created_at").alias("first_recorded")
    )
    source_df = updates_df.join(existing_df, keys, "left")
    source_df = source_df.withColumn(
        "created_at", F.coalesce("first_recorded", "created_at")
    )
    return table.merge(source_df.drop("first_recorded"), on=keys).added
