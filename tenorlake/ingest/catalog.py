"""Queries on the series catalog, which defines the series to load, their labels and benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.operators.latest import greatest_by


def get_active_entries(catalog: DataFrame, feed: str | None = None) -> DataFrame:
    """Return active entries with a ``series_id``. Without an ``active`` column, all are active."""
    entries = catalog.filter(F.isnotnull("series_id"))
    if "active" in catalog.columns:
        entries = entries.filter("active")
    return entries if feed is None else entries.filter(F.col("feed") == feed)


def get_series_labels(
    catalog: DataFrame, feed: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per active series in a feed, with the labels of its last active entry."""
    entries = get_active_entries(catalog, feed)
    return greatest_by(entries, ["series_id"], ["line_no", *labels]).drop("line_no")


def get_benchmark_pairs(
    catalog: DataFrame, asset_classes: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``(series_id, benchmark_id)`` pairs of active market entries."""
    entries = get_active_entries(catalog, "MARKET").filter(F.isnotnull("benchmark_id"))
    if asset_classes:
        entries = entries.filter(F.col("asset_class").isin(*asset_classes))
    return entries.select("series_id", "benchmark_id").distinct()
