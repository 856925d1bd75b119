"""Periodic refresh job that ingests landed data, rebuilds the models and runs data tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tenorlake.ingest import models
from tenorlake.ingest.feeds import Feed
from tenorlake.ingest.landed import DateRange
from tenorlake.ingest.loader import ingest
from tenorlake.lake import declared
from tenorlake.lake.store import Lake


@dataclass(frozen=True)
class RefreshResult:
    """The load report, rebuilt models keyed by name, and data test results."""

    report: DataFrame
    models: dict[str, DataFrame]
    test_results: DataFrame


def refresh(
    lake: Lake,
    landed: DataFrame,
    catalog: DataFrame,
    *,
    days: DateRange | None = None,
    run_at: datetime | None = None,
    after_feed: Callable[[Feed], None] | None = None,
) -> RefreshResult:
    """Incrementally load every feed, rebuild the models and run their data tests.

    No checkpoint file is needed. Each step is atomic and derives its remaining work from table
    state, so an interrupted run can be completed by rerunning it.
    """
    load_result = ingest(
        lake, landed, catalog, days=days, run_at=run_at, after_feed=after_feed
    )
    built_models = build_models(lake)
    return RefreshResult(
        load_result.report, built_models, models.run_data_tests(lake, built_models)
    )


def build_models(lake: Lake) -> dict[str, DataFrame]:
    """Rebuild the staging views and the economic fact table from the lake's raw tables."""
    staged_market = models.stage_market(lake.declared(declared.MARKET_DATA).read())
    economic = lake.declared(declared.ECONOMIC_INDICATORS).read()
    return {
        models.STAGED_MARKET: models.register_view(staged_market, models.STAGED_MARKET),
        **models.build_economic_models(lake, economic),
    }


def create_views(lake: Lake) -> None:
    """Register temporary views for all lake tables (``raw.x`` as ``raw_x``) and staging models."""
    staging_models = {
        declared.MARKET_DATA.full_name: (models.STAGED_MARKET, models.stage_market),
        declared.ECONOMIC_INDICATORS.full_name: (
            models.STAGED_ECONOMIC,
            models.stage_economic,
        ),
    }
    for table_name in lake.names():
        df = models.register_view(lake.read(table_name), table_name.replace(".", "_"))
        if table_name in staging_models:
            view_name, transform = staging_models[table_name]
            models.register_view(transform(df), view_name)
