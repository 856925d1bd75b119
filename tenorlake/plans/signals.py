"""Spreads, rolling statistics and event studies of yields and market series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.analytics import (
    backtest,
    derived,
    indicators,
    policy,
    seasonality,
    spreads,
)
from tenorlake.analytics.histories import get_market_history
from tenorlake.analytics.spreads import CROSS_MARKET_TYPES
from tenorlake.functions.rates import BP_PER_PERCENT, to_basis_points
from tenorlake.ingest.catalog import get_benchmark_pairs
from tenorlake.lake import declared
from tenorlake.lake.store import Lake
from tenorlake.operators.conform import union_by_name, with_audit_columns
from tenorlake.operators.sizing import Workload
from tenorlake.plans import derivatives
from tenorlake.sources import reference_files
from tenorlake.sources.inputs import read_input


def build_calculated_spreads(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store every curve's slope and butterfly spreads, with z-scores and a one-year percentile."""
    yields = read_input(spark, data_dir, "treasury_yields")
    return derived.TENOR_SPREADS.rebuild(Lake(spark, lake_dir), yields)


def build_cross_market_spreads(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store swap, funding and futures basis spreads, with z-scores and a one-year percentile."""
    df = _compute_cross_market_spreads(spark, data_dir)
    predicate = F.col("spread_type").isin(*CROSS_MARKET_TYPES)
    return derived.replace_rows(
        Lake(spark, lake_dir), declared.DERIVED_SPREADS, df, predicate
    )


def spread_reversion_backtest(
    spark: SparkSession, data_dir: str, *, entry: float = 2.0
) -> DataFrame:
    """Return mean-reversion trades for every spread, opened beyond a z-score of ``entry``."""
    tenor_spreads = spreads.tenor_spreads(
        read_input(spark, data_dir, "treasury_yields"), legs_only=True
    )
    curve_spreads = tenor_spreads.withColumnRenamed("curve_type", "entity")
    all_spreads = union_by_name(
        [_compute_cross_market_spreads(spark, data_dir), curve_spreads]
    )
    return backtest.backtest_mean_reversion(all_spreads, spreads.SPREAD, entry=entry)


def yield_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curve point's month-end, quarter-end and seasonal moves with other days."""
    return seasonality.compute_calendar_effects(
        read_input(spark, data_dir, "treasury_yields")
    )


def curve_inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which a curve's ten-year yield stayed below its two-year yield."""
    return spreads.inversion_episodes(read_input(spark, data_dir, "treasury_yields"))


def spread_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mid swap rates minus the government yield for the same market, date and tenor."""
    return spreads.swap_spreads(
        read_input(spark, data_dir, "swap_rates"),
        read_input(spark, data_dir, "treasury_yields"),
    )


def spread_series_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funding spreads: each rate series minus its benchmark, in basis points."""
    pairs = get_benchmark_pairs(
        read_input(spark, data_dir, "series_catalog"), ["RATE", "TREASURY"]
    )
    paired = spreads.paired_values(read_input(spark, data_dir, "market_data"), pairs)
    spread = to_basis_points(F.col("value") - F.col("benchmark_value"), BP_PER_PERCENT)
    return paired.withColumn("spread_bp", spread)


def rolling_zscore_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling z-scores and percentiles for each market series."""
    market = read_input(spark, data_dir, "market_data")
    history = get_market_history(market).repartition(
        Workload.of(market).tasks(), "series_id"
    )
    return indicators.with_unusualness(history, ["series_id"], "value")


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60-day correlation and beta of each series' changes against its benchmark's."""
    pairs = get_benchmark_pairs(read_input(spark, data_dir, "series_catalog"))
    market = read_input(spark, data_dir, "market_data")
    num_partitions = Workload.of(market).tasks()
    paired = spreads.paired_values(market, pairs).repartition(
        num_partitions, "series_id", "benchmark_id"
    )
    return indicators.benchmark_correlations(paired)


def realized_volatility(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store the realized volatility of every yield and bond price over 20, 60 and 252 days."""
    sources = (
        read_input(spark, data_dir, name)
        for name in ("treasury_yields", "treasury_prices")
    )
    return derived.VOLATILITY.rebuild(Lake(spark, lake_dir), *sources)


def yield_momentum_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-, six- and twelve-month momentum and Bollinger bands for every curve point."""
    return indicators.momentum_and_bands(read_input(spark, data_dir, "treasury_yields"))


def policy_rate_changes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load central bank meetings, deriving each rate change and any missing decision type."""
    decisions = policy.derive_rate_decisions(_read_policy_meetings(spark, data_dir))
    decisions_with_audit = with_audit_columns(decisions)
    stored = Lake(spark, lake_dir).store_declared(
        declared.POLICY_MEETINGS, decisions_with_audit
    )
    return stored.select(*decisions.columns)


def policy_meeting_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curve point's yield change around each policy meeting."""
    yields = read_input(spark, data_dir, "treasury_yields")
    return policy.compute_meeting_reactions(
        _read_policy_meetings(spark, data_dir), yields
    )


def _compute_cross_market_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spreads.cross_market_spreads(
        spread_swap(spark, data_dir),
        spread_series_pair(spark, data_dir),
        derivatives.spread_futures_basis(spark, data_dir),
        derivatives.futures_front_roll(spark, data_dir),
    )


def _read_policy_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_files.policy_meetings(
        read_input(spark, data_dir, "reference_lines")
    )
