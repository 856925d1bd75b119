"""Yield curve dynamics: mean reversion, principal component analysis and cointegration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.histories import (
    CURVE_DAY_KEYS,
    history_window,
    collect_sorted_arrays,
    pivot_complete_days,
)
from tenorlake.functions.rates import TRADING_DAYS_PER_YEAR, dot, round_binary
from tenorlake.operators.vectorized import RaggedArray, apply_kernel

STANDARD_TENORS = ("1M", "3M", "6M", "1Y", "2Y", "3Y", "5Y", "7Y", "10Y", "20Y", "30Y")
# The 5% critical value of the Engle-Granger test for two series (MacKinnon 1991).
COINTEGRATION_THRESHOLD = -3.34

_UNIT_ROOT_THRESHOLD = 0.999999
_PERFECT_FIT_TOLERANCE = 1e-16


def fit_autoregression(
    history: DataFrame, keys: Sequence[str], value_col: str, min_pairs: int = 60
) -> DataFrame:
    """Fit an AR(1), next = ``intercept`` + ``persistence`` * previous, per non-constant series.

    The regression target is the first difference rather than the level. The fit is equivalent,
    but avoids catastrophic cancellation when computing a small ``residual_variance``.
    """
    lagged = (
        history.withColumn("previous", F.lag(value_col).over(history_window(*keys)))
        .filter(F.isnotnull("previous"))
        .withColumn("step", F.col(value_col) - F.col("previous"))
    )
    slope = F.regr_slope("step", "previous")
    residual_variance = F.var_pop("step") - slope * F.covar_pop("step", "previous")
    return (
        lagged.groupBy(*keys)
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_intercept("step", "previous").alias("intercept"),
            (1 + slope).alias("persistence"),
            F.greatest(residual_variance, F.lit(0.0)).alias("residual_variance"),
            F.avg(value_col).alias("mean"),
            (F.min("previous") < F.max("previous")).alias("varies"),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.col("varies"))
        .drop("varies")
    )


def calibrate_vasicek(short_rates: DataFrame) -> DataFrame:
    """Calibrate annualized Vasicek (1977) parameters to each curve's daily short-rate ``yield``.

    Reversion speed, long-run rate and volatility are null if the series is not mean-reverting.
    """
    persistence = F.col("persistence")
    valid_persistence = F.when(
        (persistence > 0) & (persistence < _UNIT_ROOT_THRESHOLD), persistence
    )
    speed = -TRADING_DAYS_PER_YEAR * F.log(valid_persistence)
    return fit_autoregression(short_rates, ["curve_type"], "yield").select(
        "curve_type",
        "pair_count",
        "persistence",
        speed.alias("reversion_speed"),
        (F.col("intercept") / (1 - valid_persistence)).alias("long_run_rate"),
        F.sqrt(
            2 * speed * F.col("residual_variance") / (1 - valid_persistence**2)
        ).alias("volatility"),
    )


def fit_pca(
    daily_yields: DataFrame,
    tenors: Sequence[str],
    n_components: int = 3,
    min_days: int = 30,
) -> DataFrame:
    """Fit a PCA per curve, returning ``means``, ``loadings`` and ``explained_share``.

    Each input row must have all tenors. MLlib is not used because it fits one matrix per job, and
    each curve has its own matrix. Components are sorted by descending variance and signed so that
    the loading with the largest magnitude is positive.
    """
    n_tenors = len(tenors)

    def decompose(histories: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        means, loadings, variance_ratios = [], [], []
        for history in histories.rows():
            yields = history.reshape(-1, n_tenors)
            eigenvalues, eigenvectors = np.linalg.eigh(
                np.cov(yields - yields[0], rowvar=False)
            )
            components = eigenvectors.T[::-1][:n_components]
            dominant_loadings = components[
                np.arange(n_components), np.abs(components).argmax(axis=1)
            ]
            means.append(yields.mean(axis=0))
            loadings.append((components * np.sign(dominant_loadings)[:, None]).ravel())
            variance_ratios.append(
                eigenvalues[-n_components:].sum() / eigenvalues.sum()
            )
        return np.array(means), np.array(loadings), np.array(variance_ratios)

    histories = (
        collect_sorted_arrays(
            daily_yields.withColumn("yields", F.array(*tenors)),
            ["curve_type"],
            "date",
            "yields",
        )
        .filter(F.size("date") >= min_days)
        .select("curve_type", F.flatten("yields").alias("yields"))
    )
    output_schema = (
        "means array<double>, loadings array<double>, explained_share double"
    )
    component_loadings = [
        F.slice("loadings", n * n_tenors + 1, n_tenors) for n in range(n_components)
    ]
    return (
        apply_kernel(
            histories, decompose, ["yields"], output_schema, keep=["curve_type"]
        )
        .filter(F.isnotnull("explained_share"))
        .withColumn("loadings", F.array(*component_loadings))
    )


def compute_component_scores(
    daily_yields: DataFrame,
    models: DataFrame,
    tenors: Sequence[str],
    n_components: int = 3,
) -> DataFrame:
    """Project complete daily curves onto their :func:`fit_pca` components: ``pc1``, ``pc2``..."""
    centred = [F.col(tenor) - F.col("means")[i] for i, tenor in enumerate(tenors)]
    scores = [
        dot(centred, [F.col("loadings")[n][i] for i in range(len(tenors))]).alias(
            f"pc{n + 1}"
        )
        for n in range(n_components)
    ]
    return daily_yields.join(models, "curve_type").select(
        *CURVE_DAY_KEYS, *scores, "explained_share"
    )


def run_cointegration_test(
    yields: DataFrame,
    target: str = "7Y",
    hedge: Sequence[tuple[str, float]] = (("5Y", 0.6), ("10Y", 0.4)),
    min_days: int = 60,
) -> DataFrame:
    """Run the Engle-Granger (1987) test of one tenor against a weighted tenor basket, per curve.

    The target is regressed on the basket, then the differenced residual on the lagged residual.
    If either fit is perfect, the test is undefined and the last three columns are null.
    """
    legs, weights = zip(*hedge, strict=True)
    curve_window = Window.partitionBy("curve_type")
    fitted = F.col("intercept") + F.col("hedge_ratio") * F.col("mix")
    residual_diff = F.col("error") - F.col("previous")
    lagged_residual = F.col("previous")
    regression_stats = (
        pivot_complete_days(yields, [target, *legs])
        .withColumn("mix", round_binary(dot(legs, weights), 10))
        .withColumn("intercept", F.regr_intercept(target, "mix").over(curve_window))
        .withColumn("hedge_ratio", F.regr_slope(target, "mix").over(curve_window))
        .withColumn("error", F.col(target) - fitted)
        .withColumn("previous", F.lag("error").over(curve_window.orderBy("date")))
        .groupBy("curve_type", "intercept", "hedge_ratio")
        .agg(
            F.count("*").alias("day_count"),
            (F.min("mix") < F.max("mix")).alias("varies"),
            F.sum(F.col("error") ** 2).alias("error_squares"),
            F.sum(lagged_residual**2).alias("previous_squares"),
            F.sum(residual_diff**2).alias("step_squares"),
            F.sum(residual_diff * lagged_residual).alias("products"),
        )
        .filter((F.col("day_count") >= min_days) & F.col("varies"))
    )
    slope = F.try_divide("products", "previous_squares")
    rss = F.col("step_squares") - slope * F.col("products")
    is_testable = (F.col("error_squares") >= _PERFECT_FIT_TOLERANCE) & (
        rss >= _PERFECT_FIT_TOLERANCE
    )
    standard_error = F.sqrt(rss / (F.col("day_count") - 2) / F.col("previous_squares"))
    t_stat = F.when(is_testable, slope / standard_error)
    return regression_stats.select(
        "curve_type",
        "day_count",
        "intercept",
        "hedge_ratio",
        F.when(is_testable, slope).alias("adjustment"),
        t_stat.alias("t_stat"),
        (t_stat < COINTEGRATION_THRESHOLD).alias("is_cointegrated"),
    )
