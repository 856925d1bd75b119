"""Fetch series from a provider and ingest them into the lake in one step."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.ingest.catalog import get_active_entries
from tenorlake.ingest.feeds import Feed, select_feeds
from tenorlake.ingest.landed import DateRange
from tenorlake.ingest.loader import LoadResult, Mode, ingest
from tenorlake.lake.store import Lake
from tenorlake.sources.provider import Provider, fetch_series


def fetch_and_ingest(
    lake: Lake,
    provider: Provider,
    catalog: DataFrame,
    *,
    feeds: str | Sequence[Feed] = "all",
    days: DateRange | None = None,
    mode: Mode | str = Mode.UPDATE,
    stop_on_error: bool = False,
    run_at: datetime | None = None,
) -> LoadResult:
    """Fetch every active series in the selected feeds and ingest the provider's responses.

    All releases are requested for revised feeds. A series whose request fails is reported as
    ERROR and keeps its stored rows. ``days`` defaults to all history through the run date.
    See :func:`tenorlake.ingest.loader.ingest` for the other options.
    """
    selected_feeds = select_feeds(feeds) if isinstance(feeds, str) else feeds
    run_at = run_at or datetime.now()
    days = days or DateRange(end=run_at.date())
    is_revised = F.col("feed").isin(
        [feed.name for feed in selected_feeds if feed.is_revised]
    )
    series = (
        get_active_entries(catalog)
        .filter(F.col("feed").isin([feed.name for feed in selected_feeds]))
        .select("series_id", is_revised.alias("releases"))
        .distinct()
    )
    responses = fetch_series(
        series,
        provider,
        days.start,
        days.end,
        stop_on_error=stop_on_error,
        fetched_at=run_at,
    )
    options = {
        "days": days,
        "mode": mode,
        "stop_on_error": stop_on_error,
        "run_at": run_at,
    }
    return ingest(lake, responses, catalog, feeds=selected_feeds, **options)
