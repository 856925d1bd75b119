"""Analytics jobs for futures, trader positions, swaps, swaptions, caps and floors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorlake.analytics import caps, derived, futures, swap_pricing, swaptions
from tenorlake.analytics.bonds import bond_terms
from tenorlake.lake.store import Lake
from tenorlake.sources import reference_files
from tenorlake.sources.inputs import read_input


def futures_prior_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous settlement price and daily change of every futures contract."""
    return futures.settlement_changes(read_input(spark, data_dir, "treasury_futures"))


def futures_front_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roll calendar and continuous series of every future, based on open interest."""
    return futures.front_contracts(read_input(spark, data_dir, "treasury_futures"))


def spread_futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross basis of every deliverable bond and flag the cheapest to deliver."""
    return futures.gross_basis(_read_deliverable_quotes(spark, data_dir))


def futures_implied_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied repo rate earned by buying each deliverable bond and delivering it."""
    terms_df = bond_terms(read_input(spark, data_dir, "treasury_auctions"))
    return futures.implied_repo(_read_deliverable_quotes(spark, data_dir), terms_df)


def futures_net_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deliverable bond's basis net of carry, financed at the term repo rate."""
    implied_repo_df = futures_implied_repo(spark, data_dir)
    terms_df = bond_terms(read_input(spark, data_dir, "treasury_auctions"))
    return futures.net_basis(
        implied_repo_df, terms_df, read_input(spark, data_dir, "repo_rates")
    )


def futures_calendar_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each future's calendar spread to the next delivery month, and its roll progress."""
    return futures.calendar_spreads(read_input(spark, data_dir, "treasury_futures"))


def positioning_changes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write each trader category's net position, its weekly changes and how extreme it is."""
    positions_df = read_input(spark, data_dir, "trader_positions")
    return derived.POSITIONING.rebuild(Lake(spark, lake_dir), positions_df)


def asof_join_positions(
    spark: SparkSession, data_dir: str, *, category: str = "LEVERAGED"
) -> DataFrame:
    """As-of join daily futures rows to the latest weekly position of one trader category."""
    sessions_df = read_input(spark, data_dir, "treasury_futures").select(
        *futures.SESSION, "open_interest"
    )
    positions_df = read_input(spark, data_dir, "trader_positions")
    return futures.with_latest_position(sessions_df, positions_df, category)


def swaption_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the at-the-money level, skew and curvature of every swaption smile."""
    return swaptions.smile_shapes(read_input(spark, data_dir, "swaption_vols"))


def implied_vs_realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare at-the-money swaption volatility with the matching yield's realized volatility."""
    return swaptions.volatility_premium(
        read_input(spark, data_dir, "swaption_vols"),
        read_input(spark, data_dir, "treasury_yields"),
    )


def swaption_sabr_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a normal SABR smile to every expiry and tenor of every swaption surface."""
    return swaptions.calibrate_sabr(read_input(spark, data_dir, "swaption_vols"))


def swap_swaption_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value standard swaps and swaptions for each swap curve and date, with DV01 and hedges."""
    return swap_pricing.value_standard_instruments(
        read_input(spark, data_dir, "swap_rates"),
        read_input(spark, data_dir, "swaption_vols"),
        reference_files.swap_conventions(
            read_input(spark, data_dir, "reference_lines")
        ),
    )


def capfloor_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every quoted cap and floor on the same day's swap curve, with DV01 and vega."""
    return caps.value_caps_and_floors(
        read_input(spark, data_dir, "capfloor_vols"),
        read_input(spark, data_dir, "swap_rates"),
    )


def _read_deliverable_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return futures.deliverable_quotes(
        read_input(spark, data_dir, "treasury_prices"),
        read_input(spark, data_dir, "treasury_futures"),
        read_input(spark, data_dir, "treasury_auctions"),
    )
