"""Fit volatility models, and train predictive models evaluated on an out-of-time holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorlake.forecasting import direction, garch, nowcast, regimes, returns
from tenorlake.lake.store import Lake
from tenorlake.sources.inputs import read_input

HOLD_OUT_FROM = date(2024, 7, 1)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every market series and forecast its next-day volatility."""
    return garch.fit_garch(read_input(spark, data_dir, "market_data"))


def yield_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each curve's days as calm or volatile with a two-state hidden Markov model."""
    return regimes.classify_regimes(read_input(spark, data_dir, "treasury_yields"))


def yield_direction_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoff: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict whether each yield will be higher in a week from yield, market and economic data."""
    return direction.predict_direction(
        Lake(spark, lake_dir),
        read_input(spark, data_dir, "treasury_yields"),
        read_input(spark, data_dir, "market_data"),
        read_input(spark, data_dir, "economic_indicators"),
        cutoff,
    )


def forward_return_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoff: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict each market series' one-month forward return and rank into daily quintiles."""
    market_df = read_input(spark, data_dir, "market_data")
    return returns.rank_by_predicted_return(Lake(spark, lake_dir), market_df, cutoff)


def economic_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Nowcast each economic observation from data published before its first release."""
    economic_df = read_input(spark, data_dir, "economic_indicators")
    return nowcast.nowcast(Lake(spark, lake_dir), economic_df, cutoff)
