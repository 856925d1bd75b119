"""Batch loader that processes each feed in one query plan and reports an outcome per series.

A run first builds a *manifest*: one row per series with its labels, row counts, corruption flag
and high-water mark. Landed rows are then enriched with this metadata in a single join, which is
broadcast when the manifest is small and salted otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.ingest.catalog import get_active_entries, get_series_labels
from tenorlake.ingest.feeds import Feed, select_feeds
from tenorlake.ingest.landed import DateRange, parse_landed
from tenorlake.ingest.marks import HighWaterMarks, is_after_high_water_mark
from tenorlake.lake.store import Lake
from tenorlake.lake.table import MergeResult, SidecarBuilders, Table
from tenorlake.operators.conform import union_labelled, with_audit_columns
from tenorlake.operators.latest import greatest_by
from tenorlake.operators.lookup import fits_broadcast, lookup_join
from tenorlake.session import materialize

log = logging.getLogger(__name__)

REPORT_TABLE = "ops.ingest_report"

_SERIES_KEYS = ["feed", "series_id"]


class Mode(StrEnum):
    """How a load handles existing rows in the target table."""

    FULL = "full"  # Append all rows.
    UPDATE = "update"  # Append only new dates or, for revised series, new releases.
    OVERWRITE = (
        "overwrite"  # Replace the date range for each series with incoming rows in it.
    )
    MERGE = "merge"  # Upsert by key.


class CorruptSeriesError(RuntimeError):
    """Raised when a series has corrupt data and ``stop_on_error`` is set."""


@dataclass(frozen=True)
class LoadResult:
    """Written rows and merge results by feed name, plus the load report, read back from storage."""

    written: dict[str, DataFrame]
    merges: dict[str, MergeResult]
    report: DataFrame


def ingest(
    lake: Lake,
    landed: DataFrame,
    catalog: DataFrame,
    *,
    feeds: str | Sequence[Feed] = "all",
    days: DateRange | None = None,
    mode: Mode | str = Mode.UPDATE,
    stop_on_error: bool = False,
    run_at: datetime | None = None,
    after_feed: Callable[[Feed], None] | None = None,
) -> LoadResult:
    """Load the landed rows of active catalog series into the lake's raw tables.

    A series with an invalid date is skipped and reported as ERROR. Other series still load unless
    ``stop_on_error`` is set. Each feed is written atomically, and raw table writes are idempotent
    in every mode except FULL. The report is appended to ``ops.ingest_report``.

    Args:
        feeds: Feed objects, comma-separated feed names, or ``all``.
        days: The observation date range to load. Defaults to all history through today.
        run_at: The ``_loaded_at`` timestamp for new rows. Defaults to the current time.
        after_feed: Callback invoked as soon as each feed is committed.
    """
    selected_feeds = select_feeds(feeds) if isinstance(feeds, str) else feeds
    days = days or DateRange()
    mode = Mode(mode)
    run_at = run_at or datetime.now()

    tables = {feed: lake.declared(feed.table) for feed in selected_feeds}
    high_water_marks = {
        feed: HighWaterMarks(table, feed) for feed, table in tables.items()
    }
    series_by_feed = {}
    for feed in selected_feeds:
        labels = get_series_labels(catalog, feed.name, feed.labels)
        use_high_water_marks = mode is Mode.UPDATE and not feed.is_revised
        series_by_feed[feed] = (
            high_water_marks[feed].attach(labels) if use_high_water_marks else labels
        )
    manifest = _build_series_manifest(series_by_feed, landed, catalog, days)
    if stop_on_error and (corrupt := manifest.filter("is_corrupt").first()):
        raise CorruptSeriesError(
            f"Series {corrupt.series_id} has a date that is no real day."
        )

    written, merges = {}, {}
    for feed, table in tables.items():
        df = with_audit_columns(_select_feed_rows(landed, manifest, feed, days), run_at)
        sidecars = high_water_marks[feed].notes()
        if mode is Mode.MERGE:
            merges[feed.name] = table.merge(
                _deduplicate_by_fetch_time(df, feed), feed.key, notes=sidecars
            )
            written[feed.name] = merges[feed.name].added
        else:
            written[feed.name] = _write_rows(df, table, feed, mode, days, sidecars)
        log.info("Stored feed %s in %s mode.", feed.name, mode)
        if after_feed:
            after_feed(feed)

    report = with_audit_columns(_build_load_report(manifest, written), run_at)
    return LoadResult(
        written, merges, lake.ensure(REPORT_TABLE, report.schema).append(report)
    )


def get_latest_landed_rows(
    landed: DataFrame, catalog: DataFrame, feed: Feed, days: DateRange
) -> DataFrame:
    """Return the deduplicated rows that a merge of one feed would upsert, without loading them."""
    manifest = _build_series_manifest(
        {feed: get_series_labels(catalog, feed.name, feed.labels)},
        landed,
        catalog,
        days,
    )
    return _deduplicate_by_fetch_time(
        _select_feed_rows(landed, manifest, feed, days), feed
    )


def get_table_columns(df: DataFrame, feed: Feed) -> list[str]:
    """Return the columns of ``df`` that are in the feed's table schema, in schema order."""
    return [name for name in feed.table.schema.names if name in df.columns]


def _build_series_manifest(
    series_by_feed: dict[Feed, DataFrame],
    landed: DataFrame,
    catalog: DataFrame,
    days: DateRange,
) -> DataFrame:
    """Materialize each feed's series with ``is_corrupt`` and landed row counts, in one pass."""

    def build_feed_stats(feed: Feed) -> Column:
        in_feed = _matches_feed(feed, landed)
        return F.struct(
            F.lit(feed.name).alias("feed"),
            F.bool_or(in_feed & feed.is_corrupt()).alias("is_corrupt"),
            F.count_if(in_feed & feed.is_fetched(days)).alias("rows_fetched"),
            F.count_if(in_feed & feed.is_valid(days)).alias("rows_valid"),
        )

    entries = get_active_entries(catalog).filter(
        F.col("feed").isin([feed.name for feed in series_by_feed])
    )
    # Filter out other feeds only if the IDs can be broadcast; a shuffle costs more than parsing.
    if fits_broadcast(series_ids := entries.select("series_id")):
        landed = landed.join(F.broadcast(series_ids), "series_id", "semi")
    feed_stats = F.array(*map(build_feed_stats, series_by_feed)).alias("per_feed")
    series_stats = parse_landed(landed).groupBy("series_id").agg(feed_stats)
    all_series = union_labelled(
        {feed.name: df for feed, df in series_by_feed.items()}, "feed"
    )
    manifest = all_series.join(
        series_stats.select("series_id", F.inline("per_feed")), _SERIES_KEYS, "left"
    )
    default_stats = {"is_corrupt": False, "rows_fetched": 0, "rows_valid": 0}
    return materialize(manifest.fillna(default_stats), "roster")


def _matches_feed(feed: Feed, landed: DataFrame) -> Column:
    """Match rows whose ``releases`` flag equals ``feed.is_revised``, or all rows if it is absent."""
    return (
        F.col("releases") == feed.is_revised
        if "releases" in landed.columns
        else F.lit(True)
    )


def _select_feed_rows(
    landed: DataFrame, manifest: DataFrame, feed: Feed, days: DateRange
) -> DataFrame:
    """Return valid, labelled rows of a feed's non-corrupt series, after any high-water mark."""
    valid_series = manifest.filter((F.col("feed") == feed.name) & ~F.col("is_corrupt"))
    mark_columns = ["resume_after"] if "resume_after" in manifest.columns else []
    labels = valid_series.select("series_id", *feed.labels, *mark_columns)
    labelled = lookup_join(
        landed.filter(_matches_feed(feed, landed)), labels, ["series_id"]
    )
    valid_rows = parse_landed(labelled).filter(feed.is_valid(days))
    return feed.transform(
        valid_rows.filter(is_after_high_water_mark()) if mark_columns else valid_rows
    )


def _write_rows(
    df: DataFrame,
    table: Table,
    feed: Feed,
    mode: Mode,
    days: DateRange,
    sidecars: SidecarBuilders,
) -> DataFrame:
    """Append or overwrite rows. Revised feed updates check only incoming periods for existing keys."""
    if mode is Mode.UPDATE and feed.is_revised:
        releases = materialize(_deduplicate_by_fetch_time(df, feed), "releases")
        existing_keys = (
            table.matching(releases.select(*feed.key)).select(*feed.key).distinct()
        )
        return table.append(releases.join(existing_keys, feed.key, "anti"))
    df = df.select(*get_table_columns(df, feed))
    if mode is Mode.OVERWRITE:
        overwrite_filter = feed.is_fetched(days, feed.table.time_column)
        overwrite_filter &= table.layout().during(days.start, days.end)
        return table.merge(
            df, on=["series_id"], within=overwrite_filter, notes=sidecars
        ).added
    return table.append(df, notes=sidecars)


def _deduplicate_by_fetch_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the latest fetched row per key, breaking ties by greatest values in table column order."""
    non_key_columns = [
        name for name in get_table_columns(df, feed) if name not in feed.key
    ]
    return greatest_by(df, feed.key, ["fetched_at", *non_key_columns]).drop(
        "fetched_at"
    )


def _build_load_report(manifest: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    written_rows = union_labelled(
        {name: df.select("series_id") for name, df in written.items()}, "feed"
    )
    new_counts = written_rows.groupBy(*_SERIES_KEYS).agg(F.count("*").alias("rows_new"))
    outcome = (
        F.when(F.col("is_corrupt"), "ERROR")
        .when(F.col("rows_fetched") == 0, "NO_DATA")
        .when(F.col("rows_valid") == 0, "NOTHING_VALID")
        .when(F.isnull("rows_new"), "NOTHING_NEW")
        .otherwise("INSERTED")
    )
    count_columns = [
        F.when(~F.col("is_corrupt"), F.zeroifnull(name)).alias(name)
        for name in ("rows_fetched", "rows_valid", "rows_new")
    ]
    return manifest.join(new_counts, _SERIES_KEYS, "left").select(
        *_SERIES_KEYS, outcome.alias("outcome"), *count_columns
    )
