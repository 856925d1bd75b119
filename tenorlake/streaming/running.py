"""Streaming aggregates that are maintained incrementally in a lake table.

Revisions and corrections arrive years late, so no watermark could evict streaming state without
dropping rows. The table itself holds the state instead: each micro-batch is aggregated to one row
per key, combined with the existing rows for those keys, and upserted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.parsing import decimal_number, real_day
from tenorlake.functions.periods import date_literal, period_label, period_number
from tenorlake.functions.rates import to_basis_points
from tenorlake.functions.values import all_not_null, is_finite
from tenorlake.lake.layout import Layout
from tenorlake.lake.store import Lake
from tenorlake.lake.table import Progress, Table
from tenorlake.operators.projection import with_columns_once
from tenorlake.session import materialize
from tenorlake.streaming.landing import process_available


@dataclass(frozen=True)
class RunningAggregate:
    """A keyed aggregate whose result is independent of arrival order and batch size.

    Attributes:
        name: Name of the job and of its table in the ``marts`` layer.
        source: Name of the streaming source table.
        entity: The first key column.
        time: The second key column. The table is partitioned by its year, and a micro-batch
            reads only the affected partitions.
        contribute: Maps input rows to the key columns and one column per entry of ``combine``.
        combine: Maps each state column to the aggregate function that merges its partial values.
        present: Converts the stored state into the final result.
    """

    name: str
    source: str
    entity: str
    time: str
    contribute: Callable[[DataFrame], DataFrame]
    combine: Mapping[str, Callable[[str], Column]]
    present: Callable[[DataFrame], DataFrame]

    def update(self, lake: Lake, stream: DataFrame) -> None:
        """Process all rows that have arrived in ``stream`` since the last update."""
        prepared_df = self.contribute(stream).withColumn(
            "year", F.year(self.time).cast("string")
        )
        keys = (self.entity, self.time)
        layout = Layout("year", cluster_by=("year", self.entity), sort_by=keys)
        lake.ensure(self._table, self._reduce(prepared_df).schema, layout)
        process_available(prepared_df, lake, self.name, self._table, self._absorb)

    def read(self, lake: Lake) -> DataFrame:
        """Return the result as of the last update."""
        return self.present(lake.read(self._table))

    @property
    def _table(self) -> str:
        return f"marts.{self.name}"

    def _reduce(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.combine.items()
        ]
        return partials_df.groupBy("year", self.entity, self.time).agg(*agg_exprs)

    def _absorb(self, batch_df: DataFrame, table: Table, progress: Progress) -> None:
        keys = [self.entity, self.time]
        updates_df = materialize(self._reduce(batch_df), "changes")
        min_date_expr = F.min(self.time).cast("date")
        years, min_date = updates_df.agg(F.collect_set("year"), min_date_expr).first()
        pruning_filter = F.col("year").isin(years) & (
            F.col(self.time) >= date_literal(min_date)
        )
        existing_df = table.read().filter(pruning_filter).join(updates_df, keys, "semi")
        combined_df = self._reduce(updates_df.unionByName(existing_df))
        table.merge(combined_df, on=keys, within=pruning_filter, progress=progress)


def _prepare_releases(landed: DataFrame) -> DataFrame:
    parsed_columns = {
        "observation_date": real_day("date"),
        "realtime_start": real_day("realtime_start"),
        "value": decimal_number("value"),
    }
    non_null_df = landed.filter(all_not_null("series_id", "realtime_start"))
    valid_df = with_columns_once(non_null_df, parsed_columns).filter(
        all_not_null(*parsed_columns)
    )
    return valid_df.select(
        "series_id",
        "observation_date",
        F.struct("realtime_start", "fetched_at", "value").alias("latest"),
        F.col("realtime_start").alias("first_release"),
    )


def _finalize_latest_vintages(state: DataFrame) -> DataFrame:
    latest_columns = [
        F.col(f"latest.{name}") for name in ("realtime_start", "value", "fetched_at")
    ]
    return state.select(
        "series_id", "observation_date", *latest_columns, "first_release"
    )


LATEST_VINTAGES = RunningAggregate(
    "latest_vintages",
    source="series_feed",
    entity="series_id",
    time="observation_date",
    contribute=_prepare_releases,
    combine={"latest": F.max, "first_release": F.min},
    present=_finalize_latest_vintages,
)


def _prepare_hourly_volume(landed: DataFrame) -> DataFrame:
    return landed.withColumn("value", decimal_number("value")).select(
        "series_id",
        period_label(period_number("fetched_at", "HOUR"), "HOUR").alias("hour_start"),
        F.lit(1).alias("row_count"),
        F.isnotnull("value").cast("int").alias("value_count"),
        *[F.col("value").alias(f"value_{stat}") for stat in ("sum", "min", "max")],
    )


def _finalize_hourly_volume(state: DataFrame) -> DataFrame:
    mean = F.try_divide("value_sum", "value_count").alias("value_mean")
    return state.select(
        "series_id",
        "hour_start",
        "row_count",
        "value_count",
        mean,
        "value_min",
        "value_max",
    )


HOURLY_VOLUME = RunningAggregate(
    "hourly_feed_volume",
    source="series_feed",
    entity="series_id",
    time="hour_start",
    contribute=_prepare_hourly_volume,
    combine={
        "row_count": F.sum,
        "value_count": F.sum,
        "value_sum": F.sum,
        "value_min": F.min,
        "value_max": F.max,
    },
    present=_finalize_hourly_volume,
)


def _prepare_curve_legs(yields: DataFrame) -> DataFrame:
    quote = F.struct("_loaded_at", "yield")
    is_valid_leg = F.col("tenor").isin("2Y", "10Y") & all_not_null("curve_type", "date")
    return yields.filter(is_valid_leg & is_finite("yield")).select(
        "curve_type",
        "date",
        F.when(F.col("tenor") == "2Y", quote).alias("short_leg"),
        F.when(F.col("tenor") == "10Y", quote).alias("long_leg"),
    )


def _finalize_curve_slopes(state: DataFrame) -> DataFrame:
    return state.filter(all_not_null("short_leg", "long_leg")).select(
        "curve_type",
        "date",
        F.col("short_leg.yield").alias("yield_2y"),
        F.col("long_leg.yield").alias("yield_10y"),
        to_basis_points(F.col("long_leg.yield") - F.col("short_leg.yield")).alias(
            "spread_bp"
        ),
        F.greatest("short_leg._loaded_at", "long_leg._loaded_at").alias("updated_at"),
    )


CURVE_SLOPES = RunningAggregate(
    "curve_slopes",
    source="treasury_yields",
    entity="curve_type",
    time="date",
    contribute=_prepare_curve_legs,
    combine={"short_leg": F.max, "long_leg": F.max},
    present=_finalize_curve_slopes,
)

RUNNING_AGGREGATES = {
    job.name: job for job in (LATEST_VINTAGES, HOURLY_VOLUME, CURVE_SLOPES)
}
