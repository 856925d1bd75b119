"""Initialize the lake, load its reference data and maintain its data dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.lake import declared, dictionary, setup
from tenorlake.lake.store import Lake
from tenorlake.operators.conform import union_by_name
from tenorlake.operators.profile import count_and_date_range
from tenorlake.plans.defaults import FEED_TABLES, RUN_AT
from tenorlake.session import concurrently
from tenorlake.sources.inputs import INPUTS, read_input, reference_folder

_PARTITIONED_TABLES = (
    "market_data",
    "economic_indicators",
    "treasury_auctions",
    "treasury_futures",
    "swap_rates",
    "treasury_prices",
)
CORE_TABLES = (
    *_PARTITIONED_TABLES,
    "treasury_yields",
    "swaption_vols",
    "trader_positions",
)


def lake_initialize(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Initialize a lake and list its tables with their column and row counts.

    Initialization runs twice before counting, to demonstrate that it is idempotent.
    """
    lake = Lake(spark, lake_dir)
    reference_dir = reference_folder(spark, data_dir)
    catalog_df = read_input(spark, data_dir, "series_catalog")
    setup.initialize(
        lake, reference_dir, catalog_df, overwrite=overwrite, run_at=RUN_AT
    )
    setup.initialize(lake, reference_dir, catalog_df, run_at=RUN_AT)
    return setup.status(lake).drop("first_date", "last_date")


def reference_csv_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load hand-maintained CSVs into typed tables by column position and return the providers."""
    lake = Lake(spark, lake_dir)
    setup.load_reference_files(lake, reference_folder(spark, data_dir))
    return lake.read(declared.SOURCES.full_name)


def table_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    names: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Record each stored table's grain, time column, partitioning, row count and date range."""
    specs = [INPUTS[name] for name in names]
    tables = {spec: read_input(spark, data_dir, spec.name) for spec in specs}
    return dictionary.upsert_table_metadata(
        Lake(spark, lake_dir), specs, tables, RUN_AT
    ).select(
        "table_name",
        "description",
        "temporal_grain",
        "primary_date_column",
        "has_revisions",
        "partition_column",
        "row_count",
        "first_date",
        "last_date",
    )


def column_inventory(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Record each column's type, description, roles and null count for the three feed tables."""
    tables = {INPUTS[name]: read_input(spark, data_dir, name) for name in FEED_TABLES}
    metadata_df = dictionary.upsert_column_metadata(
        Lake(spark, lake_dir), tables.keys(), tables, RUN_AT
    )
    return metadata_df.drop("schema_name", "created_at", "updated_at")


def write_partitioned_tables(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write six tables with Hive-style partitioning and read them back for per-partition stats.

    Date-partitioned tables get one partition per month. Null and empty values share a partition.
    """
    lake = Lake(spark, lake_dir)

    def write_and_summarize(name: str) -> DataFrame:
        spec = INPUTS[name]
        df = read_input(spark, data_dir, name)
        layout = spec.layout
        if layout.folder_by:
            df = df.withColumn(layout.folder_by, F.nullif(layout.folder_by, F.lit("")))
        stored_df = lake.store(f"partitioned.{name}", df, layout)
        partition_col = F.col(layout.folder_columns[0]).alias("partition_value")
        by_partition = stored_df.groupBy(F.lit(name).alias("table_name"), partition_col)
        return by_partition.agg(*count_and_date_range(spec.time_column))

    return union_by_name(concurrently(spark, write_and_summarize, _PARTITIONED_TABLES))
