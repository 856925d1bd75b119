"""Extract series and load them into the lake's raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.functions.parsing import real_day
from tenorlake.functions.periods import timestamp_ntz_literal
from tenorlake.ingest import models
from tenorlake.ingest.catalog import get_active_entries
from tenorlake.ingest.feeds import CURVE, ECONOMIC, FEEDS, MARKET, Feed
from tenorlake.ingest.fetching import fetch_and_ingest
from tenorlake.ingest.landed import DateRange, scan_observations, scan_releases
from tenorlake.ingest.loader import Mode, ingest
from tenorlake.ingest.refresh import refresh
from tenorlake.ingest.summaries import compute_landed_monthly_yields
from tenorlake.ingest.vendor import load_vendor_rows
from tenorlake.lake import declared
from tenorlake.lake.store import Lake
from tenorlake.operators.conform import union_labelled
from tenorlake.plans.defaults import FEED_TABLES, LOAD_RANGE, RUN_AT, open_seeded_lake
from tenorlake.sources.inputs import LAKE_TABLES, read_input
from tenorlake.sources.provider import Provider, fetch_series
from tenorlake.sources.replay import create_replay_provider

BACKFILL_RANGE = DateRange(date(2024, 10, 1), date(2024, 12, 31))
RECENT_RANGE = DateRange(date(2024, 1, 1), LOAD_RANGE.end)
FETCH_TIMES = (datetime(2025, 2, 1), RUN_AT)


def scan_series_range(
    spark: SparkSession, data_dir: str, *, days: DateRange = RECENT_RANGE
) -> DataFrame:
    """Extract the landed observations of all active series within a date range."""
    landed_df, catalog_df = _read_feed_and_catalog(spark, data_dir)
    return scan_observations(
        landed_df, get_active_entries(catalog_df).select("series_id").distinct(), days
    )


def scan_vintage_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2020, 1, 1),
    as_of: date = date(2024, 6, 30),
) -> DataFrame:
    """Extract economic releases from the landed feed, both in full and as of a given date."""
    landed_df = read_input(spark, data_dir, "series_feed")
    scans = {
        "ALL": scan_releases(landed_df, start),
        "AS_OF": scan_releases(landed_df, start, as_of),
    }
    return union_labelled(scans, "scan_mode")


def custom_series_source(
    spark: SparkSession,
    data_dir: str,
    *,
    provider: Provider | None = None,
    days: DateRange = RECENT_RANGE,
    stop_on_error: bool = False,
) -> DataFrame:
    """Fetch every active series from a provider, by default one that replays the landed feed.

    A failed series produces a single row with ``failed`` set to true and ``error`` populated.
    """
    provider = provider or create_replay_provider(
        read_input(spark, data_dir, "series_feed")
    )
    active_entries_df = get_active_entries(
        read_input(spark, data_dir, "series_catalog")
    )
    fetched_df = fetch_series(
        active_entries_df.select("series_id").distinct(),
        provider,
        days.start,
        days.end,
        stop_on_error=stop_on_error,
    )
    failed = F.isnotnull("error").alias("failed")
    return fetched_df.select(
        "series_id", real_day("date").alias("date"), "value", failed, "error"
    )


def ingest_from_source(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    provider: Provider | None = None,
    run_times: Sequence[datetime] = FETCH_TIMES,
    stop_on_error: bool = False,
) -> DataFrame:
    """Fetch and load all three feeds at each run time, then return the stored values.

    Without a ``provider``, each run replays the landed rows fetched before its run time.
    """
    lake = Lake(spark, lake_dir)
    catalog_df = read_input(spark, data_dir, "series_catalog")

    def create_provider_as_of(cutoff: datetime) -> Provider:
        landed_df = read_input(spark, data_dir, "series_feed")
        return create_replay_provider(
            landed_df.filter(F.col("fetched_at") < timestamp_ntz_literal(cutoff))
        )

    for run_at in run_times:
        run_provider = provider or create_provider_as_of(run_at)
        fetch_and_ingest(
            lake, run_provider, catalog_df, stop_on_error=stop_on_error, run_at=run_at
        )
    column_aliases = {"observation_date": "date", "yield": "value"}
    tables = {
        f.name: lake.declared(f.table).read().withColumnsRenamed(column_aliases)
        for f in FEEDS
    }
    return union_labelled(tables, "feed").select(
        "feed",
        "series_id",
        "date",
        "value",
        "realtime_start",
        "realtime_end",
        "_loaded_at",
    )


def monthly_mean_yield(
    spark: SparkSession, data_dir: str, *, days: DateRange = LOAD_RANGE
) -> DataFrame:
    """Compute each curve point's monthly mean yield directly from the landed feed."""
    return compute_landed_monthly_yields(*_read_feed_and_catalog(spark, data_dir), days)


def ingest_market_full(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load the full landed history of the scalar market series and return the rows written."""
    return _load(Lake(spark, lake_dir), data_dir, MARKET, Mode.FULL, days, run_at)


def ingest_yields_full(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load all landed curve points, converting percent to decimal, and return the rows written."""
    return _load(Lake(spark, lake_dir), data_dir, CURVE, Mode.FULL, days, run_at)


def ingest_vintages_full(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load every landed release of the economic series and return the rows written."""
    return _load(Lake(spark, lake_dir), data_dir, ECONOMIC, Mode.FULL, days, run_at)


def ingest_market_update(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Incrementally load and return the rows after each market series' latest stored date."""
    lake = open_seeded_lake(spark, data_dir, lake_dir, ["market_data"])
    return _load(lake, data_dir, MARKET, Mode.UPDATE, days, run_at)


def ingest_yields_update(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Incrementally load and return the rows after each curve point's latest stored date."""
    lake = open_seeded_lake(spark, data_dir, lake_dir, ["treasury_yields"])
    return _load(lake, data_dir, CURVE, Mode.UPDATE, days, run_at)


def ingest_vintages_update(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Incrementally load and return economic releases not yet stored, even for old periods."""
    lake = open_seeded_lake(spark, data_dir, lake_dir, ["economic_indicators"])
    return _load(lake, data_dir, ECONOMIC, Mode.UPDATE, days, run_at)


def ingest_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    feeds: str | Sequence[Feed] = "all",
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
    mode: Mode | str = Mode.UPDATE,
    stop_on_error: bool = False,
) -> DataFrame:
    """Load the selected feeds in one run and report the outcome for each series."""
    return ingest(
        open_seeded_lake(spark, data_dir, lake_dir, FEED_TABLES),
        *_read_feed_and_catalog(spark, data_dir),
        feeds=feeds,
        days=days,
        mode=mode,
        stop_on_error=stop_on_error,
        run_at=run_at,
    ).report.drop("_loaded_at")


def ingest_backfill_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = BACKFILL_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Backfill a date range of market data, overwriting stored rows, and return the full table."""
    lake = open_seeded_lake(spark, data_dir, lake_dir, ["market_data"])
    _load(lake, data_dir, MARKET, Mode.OVERWRITE, days, run_at)
    return lake.read(MARKET.table.full_name)


def upsert_market_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert the feed into the market table, so that corrections replace stored values.

    Returns the full table, with each row marked as REPLACED, INSERTED or KEPT.
    """
    lake = open_seeded_lake(spark, data_dir, lake_dir, ["market_data"])
    inputs = _read_feed_and_catalog(spark, data_dir)
    result = ingest(
        lake, *inputs, feeds=[MARKET], days=days, mode=Mode.MERGE, run_at=run_at
    )
    return result.merges[MARKET.name].with_actions("merge_action")


def lake_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    days: DateRange = LOAD_RANGE,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Simulate failure recovery: interrupt the refresh after its first feed, then rerun it.

    Returns the row count, series count and latest date of the three raw tables and two models.
    """
    lake = open_seeded_lake(spark, data_dir, lake_dir, FEED_TABLES)
    landed_df, catalog_df = _read_feed_and_catalog(spark, data_dir)

    def interrupt(feed: Feed) -> None:
        raise InterruptedError(f"Stopped after feed {feed.name}.")

    with suppress(InterruptedError):
        refresh(
            lake, landed_df, catalog_df, days=days, run_at=run_at, after_feed=interrupt
        )
    built_models = refresh(lake, landed_df, catalog_df, days=days, run_at=run_at).models

    tables = {name: lake.read(LAKE_TABLES[name].full_name) for name in FEED_TABLES}
    tables |= {
        name: built_models[name]
        for name in (models.STAGED_MARKET, models.ECONOMIC_FACT)
    }
    table_stats = {
        name: df.withColumnRenamed("observation_date", "date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("series_id").alias("series_count"),
            F.max("date").alias("last_date"),
        )
        for name, df in tables.items()
    }
    return union_labelled(table_stats, "table_name")


def conform_swaption_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load a vendor's volatility file by column name, quarantining rows that fail to cast."""
    vendor_df = read_input(spark, data_dir, "swaption_vols")
    result = load_vendor_rows(
        Lake(spark, lake_dir), declared.MARKET_SWAPTION_VOLS, vendor_df
    )
    return result.accepted


def _read_feed_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "series_feed"), read_input(
        spark, data_dir, "series_catalog"
    )


def _load(
    lake: Lake, data_dir: str, feed: Feed, mode: Mode, days: DateRange, run_at: datetime
) -> DataFrame:
    landed_df, catalog_df = _read_feed_and_catalog(lake.spark, data_dir)
    result = ingest(
        lake, landed_df, catalog_df, feeds=[feed], days=days, mode=mode, run_at=run_at
    )
    return result.written[feed.name]
