"""Run data quality checks on the loaded tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorlake.ingest.feeds import MARKET
from tenorlake.ingest.landed import DateRange
from tenorlake.ingest.loader import get_latest_landed_rows
from tenorlake.ingest.summaries import (
    check_freshness,
    reconcile,
    summarize_stored_ranges,
)
from tenorlake.lake.declared import DOMAINS
from tenorlake.lake.store import Lake
from tenorlake.operators.checks import check_domains, repeated_keys
from tenorlake.operators.conform import union_labelled
from tenorlake.session import concurrently
from tenorlake.sources import reference_files
from tenorlake.sources.inputs import read_input

ALL_DATES = DateRange(date.min, date.max)

# The logical key and the value column of each feed table.
_KEY_VALUE_COLUMNS = {
    "market_data": (["series_id", "date"], "value"),
    "treasury_yields": (["curve_type", "tenor", "date"], "yield"),
    "economic_indicators": (
        ["series_id", "observation_date", "realtime_start"],
        "value",
    ),
}
_COLUMN_ALIASES = {
    "series_id": "entity",
    "curve_type": "entity",
    "observation_date": "date",
}


def check_enum_domains(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine and return economic rows with an unknown frequency, provider or unit."""
    lake = Lake(spark, lake_dir)
    domains = {
        "frequency": DOMAINS["frequency_type"],
        "source": reference_files.source_codes(
            read_input(spark, data_dir, "reference_lines")
        ),
        "unit": DOMAINS["unit_type"],
    }
    valid_df, rejected_df = check_domains(
        read_input(spark, data_dir, "economic_indicators"), domains
    )
    writes = [
        ("marts.valid_economic_indicators", valid_df),
        ("ops.rejected_economic_rows", rejected_df),
    ]
    _, quarantined_df = concurrently(spark, lambda write: lake.store(*write), writes)
    return quarantined_df.select(
        "series_id", "observation_date", "realtime_start", *domains, "reasons"
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys from repeated loads and flag those with conflicting values."""
    audits = {}
    for name, (key_cols, value_col) in _KEY_VALUE_COLUMNS.items():
        duplicates_df = repeated_keys(
            read_input(spark, data_dir, name), key_cols, value_col
        )
        audits[name] = duplicates_df.withColumnsRenamed(_COLUMN_ALIASES)
    return union_labelled(audits, "table_name").select(
        "table_name",
        "entity",
        "tenor",
        "date",
        "realtime_start",
        "row_count",
        "value_count",
        "is_conflict",
        "last_loaded_at",
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range and value range of every market series and curve point.

    Yields are in percent. ``last_date`` is the high-water mark for the next incremental load.
    """
    market_df, yields_df = (
        read_input(spark, data_dir, n) for n in ("market_data", "treasury_yields")
    )
    summaries = {
        "CURVE": summarize_stored_ranges(
            yields_df, ["curve_type", "tenor"], "yield", scale=100
        ),
        "MARKET": summarize_stored_ranges(market_df, ["series_id"], "value"),
    }
    renamed_dfs = {
        feed: df.withColumnsRenamed(_COLUMN_ALIASES) for feed, df in summaries.items()
    }
    return union_labelled(renamed_dfs, "feed")


def feed_reconciliation(
    spark: SparkSession, data_dir: str, *, days: DateRange = ALL_DATES
) -> DataFrame:
    """Count each market series' landed dates that are new, late, corrected or already stored."""
    landed_df, catalog_df = (
        read_input(spark, data_dir, n) for n in ("series_feed", "series_catalog")
    )
    latest_df = get_latest_landed_rows(landed_df, catalog_df, MARKET, days)
    return reconcile(latest_df, read_input(spark, data_dir, "market_data"))


def series_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Flag stale market series: those with no recent data or whose values no longer change."""
    return check_freshness(read_input(spark, data_dir, "market_data"), as_of)
