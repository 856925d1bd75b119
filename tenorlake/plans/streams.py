"""Replay a stored table through a streaming job in an isolated lake.

The table is written to a landing folder in several deliveries. The job stops after each one and
resumes from its checkpoint for the next, just as a scheduled run would.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tenorlake.ingest.feeds import MARKET
from tenorlake.lake.store import Lake
from tenorlake.plans.defaults import LOAD_RANGE, open_seeded_lake
from tenorlake.sources.inputs import INPUTS, read_input
from tenorlake.streaming import running
from tenorlake.streaming.landing import read_landing_stream, replay_deliveries
from tenorlake.streaming.market import load_market_fetches


def stream_incremental_ingest(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Ingest market fetches incrementally, appending only new dates; return the appended rows."""
    lake = open_seeded_lake(spark, data_dir, None, ["market_data"])
    table = lake.table(MARKET.table.full_name)
    start_version = table.version()
    catalog = read_input(spark, data_dir, "series_catalog")
    for fetches in _stream_deliveries(lake, data_dir, "series_feed", deliveries):
        load_market_fetches(lake, fetches, catalog, LOAD_RANGE)
    return table.written_since(start_version)


def stream_latest_vintage(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Maintain the latest vintage of each economic observation as releases and revisions arrive."""
    return _replay_into_aggregate(running.LATEST_VINTAGES, spark, data_dir, deliveries)


def stream_hourly_resample(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Maintain hourly row counts and value statistics per series to monitor feed volume."""
    return _replay_into_aggregate(running.HOURLY_VOLUME, spark, data_dir, deliveries)


def stream_curve_spread(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Update each curve's 2s10s spread as its legs and corrections arrive."""
    return _replay_into_aggregate(running.CURVE_SLOPES, spark, data_dir, deliveries)


def _replay_into_aggregate(
    aggregate: running.RunningAggregate,
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
) -> DataFrame:
    lake = Lake(spark)
    for stream in _stream_deliveries(lake, data_dir, aggregate.source, deliveries):
        aggregate.update(lake, stream)
    return aggregate.read(lake)


def _stream_deliveries(
    lake: Lake, data_dir: str, name: str, deliveries: int
) -> Iterator[DataFrame]:
    """Write deliveries in arrival order, yielding a new landing folder stream after each."""
    df = read_input(lake.spark, data_dir, name)
    folder = lake.path(f"landing.{name}")
    arrival_column = "fetched_at" if "fetched_at" in df.columns else "_loaded_at"
    for _ in replay_deliveries(df, folder, arrival_column, deliveries):
        yield read_landing_stream(lake.spark, folder, INPUTS[name].schema)
