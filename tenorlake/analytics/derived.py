"""Incrementally refresh the lake's spread, volatility and positioning tables from its raw tables.

Each derived table records the source versions it was built from. If the sources have only had
appends since then, only the series with new rows are recomputed, and they are rewritten from the
earliest new date onward. Any other source change triggers a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics import futures, indicators, spreads
from tenorlake.functions.periods import date_literal
from tenorlake.lake import declared, dictionary
from tenorlake.lake.spec import TableSpec
from tenorlake.lake.store import Lake
from tenorlake.lake.table import Progress, Table
from tenorlake.operators.conform import with_audit_columns
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.sizing import Workload
from tenorlake.session import concurrently, materialize

_SOURCE_VERSIONS_KEY = "source versions"


@dataclass(frozen=True)
class Derivation:
    """Defines how a derived table, or a subset of its rows, is computed.

    Attributes:
        table: The target table.
        entity: The column that identifies each independent time series.
        sources: Maps each raw table to the SQL expression for its entity key.
        compute: Computes the rows from the sources, counting the source rows unless ``work`` is
            provided. Output rows must not depend on rows with later dates.
        spread_types: The spread types this derivation owns in the shared spread table.
    """

    table: TableSpec
    entity: str
    sources: Mapping[TableSpec, str]
    compute: Callable[..., DataFrame]
    spread_types: tuple[str, ...] = ()

    def read(self, lake: Lake) -> DataFrame:
        """Read this derivation's rows from the target table."""
        return lake.read(self.table.full_name).filter(self._scope())

    def rebuild(self, lake: Lake, *sources: DataFrame) -> DataFrame:
        """Recompute and overwrite the rows from the given sources, and return the stored rows."""
        derived_df = self.compute(*sources)
        # The inputs may not be the lake's tables, so clear the versions to force a full refresh.
        return replace_rows(
            lake, self.table, derived_df, self._scope(), {_SOURCE_VERSIONS_KEY: None}
        )

    def refresh(self, lake: Lake, run_at: datetime) -> None:
        """Refresh the rows from the lake's raw tables, incrementally where possible."""
        target = lake.declared(self.table)
        sources = list(map(lake.declared, self.sources))
        processed_versions = target.progress(_SOURCE_VERSIONS_KEY)
        current_versions = [source.version() for source in sources]
        if processed_versions == current_versions:
            return
        progress = {_SOURCE_VERSIONS_KEY: current_versions}
        source_dfs = [source.read() for source in sources]
        workload = Workload.known(lake.spark, sum(source.count() for source in sources))
        if not processed_versions or not all(
            map(Table.only_grew_since, sources, processed_versions)
        ):
            derived_df = self.compute(*source_dfs, work=workload)
            replace_rows(lake, self.table, derived_df, self._scope(), progress, run_at)
            return

        date_col = self.table.time_column
        entity_keys = list(map(F.expr, self.sources.values()))
        appended_dfs = (
            source.written_since(version).select(entity_key.alias("_entity"), date_col)
            for source, version, entity_key in zip(
                sources, processed_versions, entity_keys, strict=True
            )
        )
        by_entity = reduce(DataFrame.union, appended_dfs).groupBy("_entity")
        changed_entities = materialize(
            by_entity.agg(F.min(date_col).alias("_since")), "changed-histories"
        )
        in_refresh_range = F.col(date_col) >= date_literal(
            changed_entities.agg(F.min("_since")).first()[0]
        )
        filtered_dfs = (
            lookup_join(
                df.withColumn("_entity", entity_key),
                changed_entities,
                ["_entity"],
                "semi",
            )
            for df, entity_key in zip(source_dfs, entity_keys, strict=True)
        )
        derived_df = _prepare_for_write(
            self.compute(*filtered_dfs, work=workload).filter(in_refresh_range), run_at
        )
        target.merge(
            derived_df,
            [self.entity],
            self._scope() & in_refresh_range,
            progress,
            bulk=True,
        )

    def _scope(self) -> Column:
        return (
            F.col("spread_type").isin(*self.spread_types)
            if self.spread_types
            else F.lit(True)
        )


TENOR_SPREADS = Derivation(
    declared.DERIVED_SPREADS,
    "curve_type",
    {declared.TREASURY_YIELDS: "curve_type"},
    spreads.tenor_spreads,
    spreads.TENOR_SPREAD_TYPES,
)
VOLATILITY = Derivation(
    declared.DERIVED_VOLATILITY,
    "instrument",
    {
        declared.TREASURY_YIELDS: "tenor || '_' || curve_type",
        declared.TREASURY_PRICES: "cusip",
    },
    indicators.realized_volatilities,
)
POSITIONING = Derivation(
    declared.DERIVED_POSITIONING,
    "contract",
    {declared.TRADER_POSITIONS: "contract"},
    futures.position_changes,
)
DERIVATIONS = (TENOR_SPREADS, VOLATILITY, POSITIONING)


def refresh_derived(lake: Lake, run_at: datetime | None = None) -> None:
    """Build or refresh all derived tables and upsert their metadata into the data dictionaries."""
    run_at, specs = run_at or datetime.now(), [
        derivation.table for derivation in DERIVATIONS
    ]
    for source in {
        source for derivation in DERIVATIONS for source in derivation.sources
    }:
        lake.declared(source)
    concurrently(
        lake.spark, lambda derivation: derivation.refresh(lake, run_at), DERIVATIONS
    )
    tables = {spec: lake.table(spec.full_name) for spec in specs}
    metadata_tasks = [
        lambda: dictionary.upsert_table_metadata(lake, specs, tables, run_at),
        lambda: dictionary.upsert_column_metadata(lake, specs, {}, run_at),
    ]
    concurrently(lake.spark, lambda task: task(), metadata_tasks)


def replace_rows(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    predicate: Column,
    progress: Progress | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the table's rows matching ``predicate`` with ``df`` and return the stored rows."""
    merge_result = lake.declared(spec).merge(
        _prepare_for_write(df, run_at), within=predicate, progress=progress
    )
    return merge_result.added.select(*df.columns)


def _prepare_for_write(df: DataFrame, run_at: datetime | None) -> DataFrame:
    if "window_days" in df.columns:
        df = df.withColumn("window", F.col("window_days"))
    return with_audit_columns(df, run_at)
