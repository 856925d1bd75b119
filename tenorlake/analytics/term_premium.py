"""Decompose yields into expected short rates and a term premium.

The model is the arbitrage-free Nelson-Siegel model with independent factors, an affine model by
Christensen, Diebold and Rudebusch (2011). The short rate is level plus slope. It is estimated in
two steps: each day's factors by least squares across maturities, then each factor's mean reversion
from its history. The second step uses the full history, so the decomposition is in-sample and is
not a point-in-time forecast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.curve_dynamics import fit_autoregression
from tenorlake.analytics.curve_fitting import DIEBOLD_LI_TAU, loadings
from tenorlake.analytics.curves import (
    bootstrap_discount_factors,
    linear_weights,
    solve_curves,
)
from tenorlake.analytics.histories import CURVE_DAY_KEYS
from tenorlake.functions.rates import TRADING_DAYS_PER_YEAR, clip

FACTORS = ("level", "slope", "curvature")
# Minimum curve points per day for a meaningful three-factor fit.
MIN_POINTS = 6
# Annualized mean reversion speeds are clipped to this range, as a short sample can look explosive.
REVERSION_SPEED_BOUNDS = (0.02, 25.0)
# Zero rates are bootstrapped up to this many years and extrapolated flat beyond.
BOOTSTRAP_YEARS = 100

_PARAMETER_COLUMNS = ("means", "speeds", "variances")
_RATE_COLUMNS = ("zero_rate", "model_rate", "expected_short_rate")
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(32)


def fit_daily_factors(curves: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Fit three factors to each curve's zero rates; they are null with fewer than ``min_points``.

    ``bend / bend_weight`` is the level variance whose convexity adjustment best fits the residuals.
    """

    def fit_batch(years: np.ndarray, quotes: np.ndarray) -> np.ndarray:
        basis = loadings(years, [DIEBOLD_LI_TAU])
        zero_rates = _bootstrap_zero_rates(years, quotes)
        projection = np.linalg.pinv(basis)
        convexity = convexity_per_variance(years)[:, 0]
        convexity_residual = basis @ projection @ convexity - convexity
        weights = np.full(len(quotes), convexity_residual @ convexity_residual)
        return np.column_stack(
            [zero_rates @ projection.T, zero_rates @ convexity_residual, weights]
        )

    fitted = F.when(F.col("point_count") >= min_points, F.col("solution"))
    fit_columns = [
        fitted[i].alias(name)
        for i, name in enumerate([*FACTORS, "bend", "bend_weight"])
    ]
    return solve_curves(curves, fit_batch, curves.columns).select(
        *curves.columns, *fit_columns
    )


def fit_factor_dynamics(factors: DataFrame, min_pairs: int = 60) -> DataFrame:
    """Estimate the factor ``means``, reversion ``speeds`` and annualized ``variances`` per curve.

    Quote noise inflates the variance of daily changes. The level variance, which dominates
    convexity at long maturities, is therefore capped at the value implied by the curves' convexity.
    ``is_speed_clipped`` flags curves with an estimate outside ``REVERSION_SPEED_BOUNDS``. Curves
    that are constant or have fewer than ``min_pairs`` pairs of consecutive days are dropped.
    """
    fitted_days = factors.filter(F.isnotnull("level"))
    histories = fitted_days.unpivot(
        list(CURVE_DAY_KEYS), list(FACTORS), "factor", "value"
    )

    def collect_by_factor(value: Column) -> Column:
        return F.array(
            *[F.max(F.when(F.col("factor") == name, value)) for name in FACTORS]
        )

    speed = TRADING_DAYS_PER_YEAR * (1 - F.col("persistence"))
    implied_variance = F.try_divide(F.sum("bend"), F.sum("bend_weight")).alias(
        "implied"
    )
    level_variance, *other_variances = (
        F.col("variances")[i] for i in range(len(FACTORS))
    )
    return (
        fit_autoregression(histories, ["curve_type", "factor"], "value", min_pairs)
        .groupBy("curve_type")
        .agg(
            collect_by_factor(F.col("mean")).alias("means"),
            collect_by_factor(clip(speed, *REVERSION_SPEED_BOUNDS)).alias("speeds"),
            collect_by_factor(TRADING_DAYS_PER_YEAR * F.col("residual_variance")).alias(
                "variances"
            ),
            F.bool_or(~speed.between(*REVERSION_SPEED_BOUNDS)).alias(
                "is_speed_clipped"
            ),
        )
        .filter(F.forall("means", F.isnotnull))
        .join(fitted_days.groupBy("curve_type").agg(implied_variance), "curve_type")
        .withColumn(
            "implied",
            F.coalesce(clip(F.col("implied"), 0.0, level_variance), level_variance),
        )
        .withColumn("variances", F.array("implied", *other_variances))
        .drop("implied")
    )


def decompose_yields(factors: DataFrame, dynamics: DataFrame) -> DataFrame:
    """Return the zero rate, the model rate and its two components for every quoted point.

    ``expected_short_rate`` is the mean short rate expected until maturity, and ``term_premium`` is
    the remainder of ``model_rate``. ``status`` is SPLIT on success. Otherwise these values are null
    and it is NO_FACTORS (no fit for the day) or NO_DYNAMICS (no estimates for the curve).
    """
    model_params = {
        f"{name}_{i}": F.col(name)[i]
        for name in _PARAMETER_COLUMNS
        for i in range(len(FACTORS))
    }
    status = (
        F.when(F.isnull("level"), "NO_FACTORS")
        .when(F.isnull("means"), "NO_DYNAMICS")
        .otherwise("SPLIT")
    )
    with_dynamics = factors.join(dynamics, "curve_type", "left").withColumn(
        "status", status
    )
    passthrough_columns = [*CURVE_DAY_KEYS, "years", "status", "is_speed_clipped"]
    zero_rate, *model_outputs = (
        F.col("solution")[F.col("slot") * 3 + i] for i in range(len(_RATE_COLUMNS))
    )
    rates = [
        zero_rate,
        *(F.when(F.col("status") == "SPLIT", output) for output in model_outputs),
    ]
    return (
        solve_curves(
            with_dynamics.withColumns(model_params),
            _decompose_rates,
            passthrough_columns,
            list(model_params),
        )
        .select("*", F.posexplode("years").alias("slot", "maturity_years"))
        .withColumns(dict(zip(_RATE_COLUMNS, rates, strict=True)))
        .withColumn("term_premium", F.col("model_rate") - F.col("expected_short_rate"))
        .select(
            *CURVE_DAY_KEYS,
            "maturity_years",
            *_RATE_COLUMNS,
            "term_premium",
            "status",
            "is_speed_clipped",
        )
    )


def convexity_per_variance(years: np.ndarray) -> np.ndarray:
    """Compute the yield reduction per unit of each factor's variance at each maturity.

    This is half the mean, over the bond's life, of the squared sensitivity of its log price to the
    factor, integrated by Gauss-Legendre quadrature.
    """
    node_years = np.outer(years, (_NODES + 1) / 2).ravel()
    sensitivities = node_years[:, None] * loadings(node_years, [DIEBOLD_LI_TAU])
    return _WEIGHTS @ sensitivities.reshape(len(years), len(_NODES), -1) ** 2 / 4


def _bootstrap_zero_rates(years: np.ndarray, par_yields: np.ndarray) -> np.ndarray:
    """Bootstrap continuously compounded zero rates at the quoted maturities.

    Bills pay no coupon, so their yields are converted directly.
    """
    grid = np.arange(1, np.ceil(2 * min(years[-1], BOOTSTRAP_YEARS)) + 1) / 2
    discount_factors = bootstrap_discount_factors(
        years, par_yields, len(grid), per_year=2, accrual=0.5
    )
    zero_rates = -np.log(discount_factors[:, 1:]) / grid @ linear_weights(grid, years).T
    return np.where(years <= 0.5, 2 * np.log1p(par_yields / 2), zero_rates)


def _decompose_rates(
    years: np.ndarray, par_yields: np.ndarray, *parameters: float
) -> np.ndarray:
    """Compute ``_RATE_COLUMNS`` for each day of one curve, flattened in maturity order."""
    means, speeds, variances = np.reshape(
        parameters, (len(_PARAMETER_COLUMNS), len(FACTORS))
    )
    basis = loadings(years, [DIEBOLD_LI_TAU])
    zero_rates = _bootstrap_zero_rates(years, par_yields)
    projection = np.linalg.pinv(basis)
    convexity = convexity_per_variance(years) @ variances
    # The daily fit ignores convexity, which shifts each factor of a curve by a constant.
    factors = zero_rates @ projection.T
    shifts = projection @ convexity
    model_rates = (factors + shifts) @ basis.T - convexity
    decays = np.outer(speeds, years)[:2]
    expected_rates = (means + shifts)[:2].sum() + (factors - means)[:, :2] @ (
        -np.expm1(-decays) / decays
    )
    return np.stack([zero_rates, model_rates, expected_rates], axis=2).reshape(
        len(par_yields), -1
    )
