"""Default settings and lake setup shared by several jobs.

Jobs use a fixed as-of date rather than the current time, so that results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tenorlake.ingest.landed import DateRange
from tenorlake.lake.store import Lake
from tenorlake.sources.inputs import LAKE_TABLES, read_input, detect_format

RUN_AT = datetime(2025, 4, 5)
LOAD_RANGE = DateRange(end=date(2025, 3, 31))
# The input tables that hold the history of the three feeds.
FEED_TABLES = ("market_data", "treasury_yields", "economic_indicators")


def open_seeded_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, table_names: Sequence[str]
) -> Lake:
    """Open a lake and seed any missing raw tables from the data directory.

    Parquet files are registered in place, which avoids a copy regardless of history size. Other
    formats are copied into the lake. The data directory is never modified.
    """
    lake = Lake(spark, lake_dir)
    for name in table_names:
        spec = LAKE_TABLES[name]
        table = lake.table(spec.full_name)
        if table.exists():
            continue
        if detect_format(spark, data_dir, name) == "parquet":
            table.create(spec.schema, spec.layout, adopt=[f"{data_dir}/{name}.parquet"])
        else:
            lake.store_declared(spec, read_input(spark, data_dir, name))
    return lake
