"""Macro factors derived from economic releases, and regressions of long-term yields on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import history_window, change
from tenorlake.analytics.vintages import get_first_releases
from tenorlake.functions.rates import round_binary
from tenorlake.functions.values import all_not_null, is_finite
from tenorlake.operators.ranking import exact_median
from tenorlake.operators.regression import fitted_value, least_squares
from tenorlake.session import materialize

CATEGORIES = ("OUTPUT", "INFLATION", "LABOR_MARKET")
UNCATEGORIZED = "UNCATEGORIZED"


def compute_monthly_factors(
    economic: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the share of first releases that increased, per ``month_end`` and category.

    Each release is compared with the first release of the previous observation in its series. The
    result has one column per category, named in lower case.
    """
    releases = get_first_releases(
        economic.filter(F.col("category").isin(*categories)), ["category"]
    )
    is_increase = (
        change("value", history_window("category", "series_id", day="observation_date"))
        > 0
    )
    shares = [
        F.avg(F.when(F.col("category") == name, F.col("rose"))).alias(name.lower())
        for name in categories
    ]
    month_end = F.last_day("release_date").alias("month_end")
    return (
        releases.withColumn("rose", is_increase.cast("int"))
        .groupBy(month_end)
        .agg(*shares)
    )


def compute_surprises(economic: DataFrame, lookback: int = 12) -> DataFrame:
    """Return each first release with its ``surprise``, the rolling z-score of its change.

    Changes are ordered by release date, then observation date. The mean and standard deviation use
    the previous ``lookback`` changes; the surprise is null unless at least two of them differ.
    """
    categorized = economic.fillna({"category": UNCATEGORIZED})
    release_window = history_window("category", "series_id").orderBy(
        "release_date", "observation_date"
    )
    lookback_window = release_window.rowsBetween(-lookback, -1)
    z_score = (F.col("move") - F.avg("move").over(lookback_window)) / F.stddev_samp(
        "move"
    ).over(lookback_window)
    has_variance = F.min("move").over(lookback_window) < F.max("move").over(
        lookback_window
    )
    return (
        get_first_releases(categorized, ["category"])
        .withColumn("move", round_binary(change("value", release_window), 8))
        .withColumn("surprise", F.when(has_variance, z_score))
    )


def compute_surprise_index(economic: DataFrame, lookback: int = 12) -> DataFrame:
    """Compute the median surprise of first releases per category and release month.

    The median is robust to a single bad value or the unstable variance of a short series.
    ``release_count`` counts all first releases, and ``scored_count`` those with a surprise.
    """
    group_keys = ["category", "month_end"]
    surprises = compute_surprises(economic, lookback).withColumn(
        "month_end", F.last_day("release_date")
    )
    scores = materialize(surprises.select(*group_keys, "surprise"), "surprises")
    counts = scores.groupBy(*group_keys).agg(
        F.count("*").alias("release_count"), F.count("surprise").alias("scored_count")
    )
    return counts.join(
        exact_median(scores, group_keys, "surprise", "surprise_index"),
        group_keys,
        "left",
    )


def build_monthly_panel(
    yields: DataFrame, factors: DataFrame, tenor: str = "10Y"
) -> DataFrame:
    """Join each curve's monthly ``mean_yield`` to the factors, dropping months with a null factor."""
    monthly_yields = (
        yields.filter(
            (F.col("tenor") == tenor) & all_not_null("curve_type") & is_finite("yield")
        )
        .groupBy("curve_type", F.last_day("date").alias("month_end"))
        .agg(F.avg("yield").alias("mean_yield"))
    )
    # Safe to broadcast: the factors have one row per calendar month regardless of input size.
    return monthly_yields.join(F.broadcast(factors.dropna()), "month_end")


def fit_exposures(panel: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit each curve's intercept and factor coefficients, in the panel's column order."""
    fits = least_squares(
        panel, ["curve_type"], _get_factor_columns(panel), "mean_yield"
    )
    exposures = fits.withColumn("factors", F.lit(_get_factor_columns(panel)))
    return exposures.filter(F.col("row_count") >= min_months)


def explain_yields(panel: DataFrame, exposures: DataFrame) -> DataFrame:
    """Return the fitted yield and residual for each curve and month."""
    fitted = fitted_value(_get_factor_columns(panel))
    return panel.join(exposures, "curve_type").select(
        "curve_type",
        "month_end",
        "mean_yield",
        fitted.alias("fitted_yield"),
        (F.col("mean_yield") - fitted).alias("residual"),
    )


def _get_factor_columns(panel: DataFrame) -> list[str]:
    return [
        name
        for name in panel.columns
        if name not in ("curve_type", "month_end", "mean_yield")
    ]
