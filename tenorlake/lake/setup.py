"""Idempotent lake initialization."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.lake import declared, dictionary
from tenorlake.lake.files import Folder
from tenorlake.lake.spec import TableSpec
from tenorlake.lake.store import Lake
from tenorlake.operators.calendar import BusinessCalendar
from tenorlake.operators.conform import with_audit_columns
from tenorlake.session import concurrently, create_small_df
from tenorlake.sources import reference_files

log = logging.getLogger(__name__)


def initialize(
    lake: Lake,
    reference_dir: str,
    catalog_df: DataFrame,
    *,
    overwrite: bool = False,
    calendar: BusinessCalendar | None = None,
    run_at: datetime | None = None,
) -> dict[str, str]:
    """Create the declared tables and load the reference data, date dimension and data dictionary.

    Existing raw data is preserved unless ``overwrite`` is set. Everything else is overwritten or
    upserted, so reruns create no duplicates. Returns the load status of each reference file.
    """
    run_at = run_at or datetime.now()
    for spec in (*declared.ALL_TABLES, *declared.OPTIONAL_RAW_TABLES):
        table = lake.table(spec.full_name)
        should_create = overwrite if table.exists() else spec in declared.ALL_TABLES
        if should_create:
            table.create(spec.schema, spec.layout)

    economic_catalog_df = with_audit_columns(
        catalog_df.filter(F.col("feed") == "ECONOMIC"), run_at
    )
    economic_series_df = economic_catalog_df.select(
        *declared.ECONOMIC_SERIES.schema.names
    )
    dates_df = (calendar or BusinessCalendar(lake.spark)).table()
    steps = [
        lambda: load_reference_files(lake, reference_dir),
        lambda: lake.store_declared(declared.ECONOMIC_SERIES, economic_series_df),
        lambda: lake.store_declared(declared.DATE_DIMENSION, dates_df),
        lambda: dictionary.upsert_table_metadata(lake, declared.ALL_TABLES, {}, run_at),
        lambda: dictionary.upsert_column_metadata(
            lake, declared.ALL_TABLES, {}, run_at
        ),
    ]
    load_statuses, *_ = concurrently(lake.spark, lambda step: step(), steps)
    return load_statuses


def load_reference_files(lake: Lake, reference_dir: str) -> dict[str, str]:
    """Overwrite each seed table from the CSV file of the same name.

    Returns LOADED, MISSING or UNREADABLE per file. Missing and unreadable files are logged and
    their tables are left unchanged.
    """

    def load_seed(spec: TableSpec) -> tuple[str, str]:
        file_name = f"{spec.name}.csv"
        lake.declared(spec)
        if not Folder(lake.spark, reference_dir).holds(file_name):
            log.warning("Skipping %s: it is not in %s.", file_name, reference_dir)
            return file_name, "MISSING"
        try:
            lines_df = reference_files.read_lines(lake.spark, reference_dir, file_name)
            parsed_df = reference_files.parse_typed_rows(
                lines_df, file_name, spec.schema
            )
            lake.store_declared(spec, parsed_df.drop("line_id"))
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Skipping %s: %s", file_name, error)
            return file_name, "UNREADABLE"
        return file_name, "LOADED"

    return dict(concurrently(lake.spark, load_seed, declared.SEED_TABLES))


def status(lake: Lake) -> DataFrame:
    """Return the column count, row count and date range of each declared table that exists.

    Column counts come from the data dictionary, falling back to the table spec.
    """
    specs = (*declared.ALL_TABLES, *declared.OPTIONAL_RAW_TABLES)
    tables = {
        s: lake.read(s.full_name) for s in specs if lake.table(s.full_name).exists()
    }
    tables_df = create_small_df(
        lake.spark,
        [(spec.layer, spec.name, len(spec.schema)) for spec in tables],
        "schema_name string, table_name string, column_count int",
    )
    if lake.table(dictionary.COLUMN_DICTIONARY).exists():
        counts_df = (
            lake.read(dictionary.COLUMN_DICTIONARY).groupBy("table_name").count()
        )
        column_count = F.coalesce(F.col("count").cast("int"), "column_count")
        tables_df = tables_df.join(counts_df, "table_name", "left").withColumn(
            "column_count", column_count
        )
    return dictionary.with_table_stats(tables_df, tables).select(
        "schema_name",
        "table_name",
        "column_count",
        "row_count",
        "first_date",
        "last_date",
    )
