"""Point-in-time and revision analysis of economic series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorlake.analytics import macro_factors, vintages
from tenorlake.lake.layout import Layout
from tenorlake.lake.store import Lake
from tenorlake.sources.inputs import read_input


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each economic series is revised."""
    return vintages.count_revisions(_read_economic_indicators(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's revision from first to latest release, and its release lag."""
    return vintages.compute_revision_sizes(_read_economic_indicators(spark, data_dir))


def close_vintage_intervals(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write each vintage with its validity interval; one vintage per observation is current."""
    history_df = vintages.build_validity_intervals(
        _read_economic_indicators(spark, data_dir)
    )
    layout = Layout(sort_by=vintages.VINTAGE_KEYS)
    return Lake(spark, lake_dir).store("marts.vintage_history", history_df, layout)


def point_in_time_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2023, 6, 30)
) -> DataFrame:
    """Return the value of every economic observation as of a given date."""
    return vintages.get_snapshot(_read_economic_indicators(spark, data_dir), as_of)


def asof_known_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2019, 1, 31),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Build a panel of each series' latest value as of each month end, without look-ahead bias."""
    return vintages.get_month_end_readings(
        _read_economic_indicators(spark, data_dir), first, last
    )


def realtime_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's year-over-year growth as of its first release date."""
    return vintages.compute_growth_at_release(
        _read_economic_indicators(spark, data_dir)
    )


def economic_surprise_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of first releases from their recent trends, by month and category."""
    return macro_factors.compute_surprise_index(
        _read_economic_indicators(spark, data_dir)
    )


def _read_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "economic_indicators")
