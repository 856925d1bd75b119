"""Daily yield curves: interpolation, bootstrapping, carry and roll-down.

A curve is one row with its maturities in the array ``years`` and its rates in ``quotes``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import CURVE_DAY_KEYS
from tenorlake.functions.rates import BP_PER_UNIT, tenor_years
from tenorlake.operators.latest import latest_values
from tenorlake.operators.projection import with_columns_once
from tenorlake.operators.vectorized import RaggedArray, apply_kernel

_CURVES_PER_BATCH = 10_000


def build_daily_curves(
    points: DataFrame,
    keys: Sequence[str] = CURVE_DAY_KEYS,
    rate_col: str = "yield",
    min_points: int = 1,
) -> DataFrame:
    """Collect the latest rate at each maturity into one row per curve, skipping invalid tenors.

    Duplicate points are rare, so the data is shuffled only once, by curve and date. It is then
    deduplicated within each partition before the arrays are built.
    """
    partitioned = with_columns_once(
        points, {"years": tenor_years("tenor")}
    ).repartition(*keys)
    latest = latest_values(
        partitioned.withColumnRenamed(rate_col, "quotes"), [*keys, "years"], "quotes"
    )
    sorted_points = F.sort_array(F.collect_list(F.struct("years", "quotes"))).alias(
        "points"
    )
    curves = (
        latest.groupBy(*keys)
        .agg(sorted_points)
        .select(*keys, "points.years", "points.quotes")
    )
    with_counts = curves.withColumn("point_count", F.size("years"))
    return with_counts.filter(F.col("point_count") >= min_points)


def solve_curves(
    curves: DataFrame,
    solver: Callable[..., np.ndarray],
    keep: Sequence[str],
    settings: Sequence[str] = (),
    terms: Sequence[str] = (),
) -> DataFrame:
    """Compute a ``solution`` array per curve, grouping curves by maturities and settings.

    Most curves share the same maturities, so work that depends only on them is done once per
    batch. ``solver`` receives the maturities, a matrix with one curve's quotes per row, the shared
    value of each numeric ``settings`` column, and a vector of per-row values for each ``terms``
    column. It returns one row per curve.
    """

    def kernel(
        years: RaggedArray, quotes: RaggedArray, *columns: np.ndarray
    ) -> list[RaggedArray]:
        setting_values = columns[: len(settings)]
        term_values = columns[len(settings) :]
        maturities = years.padded()
        rates = quotes.padded()
        groups: dict[bytes, list[int]] = {}
        for row, group_key in enumerate(np.column_stack([maturities, *setting_values])):
            groups.setdefault(group_key.tobytes(), []).append(row)
        solutions = {}
        for rows in groups.values():
            first_row, n_points = rows[0], years.lengths[rows[0]]
            solver_args = [
                *(c[first_row] for c in setting_values),
                *(c[rows] for c in term_values),
            ]
            solved = solver(
                maturities[first_row, :n_points], rates[rows, :n_points], *solver_args
            )
            solutions.update(zip(rows, solved, strict=True))
        return [RaggedArray.of([solutions[row] for row in range(len(rates))])]

    input_cols = ["years", "quotes", *settings, *terms]
    return apply_kernel(
        curves, kernel, input_cols, "solution array<double>", keep, _CURVES_PER_BATCH
    )


def explode_maturities(df: DataFrame, maturities: Sequence[float]) -> DataFrame:
    """Explode each row into one row per ``maturity_years``, with its list index in ``slot``."""
    maturity_array = F.lit([float(years) for years in maturities])
    return df.select("*", F.posexplode(maturity_array).alias("slot", "maturity_years"))


def with_linear_yield(
    curves: DataFrame, target_years: Column, output_col: str
) -> DataFrame:
    """Add the linearly interpolated yield at ``target_years``, with flat extrapolation."""
    indexed = curves.withColumn(
        "_passed", F.size(F.filter("years", lambda years: years <= target_years))
    )
    left = F.greatest(F.col("_passed") - 1, F.lit(0))
    right = F.least(F.col("_passed"), F.col("point_count") - 1)
    years, quotes = F.col("years"), F.col("quotes")
    weight = F.zeroifnull(
        F.try_divide(target_years - years[left], years[right] - years[left])
    )
    interpolated = quotes[left] + weight * (quotes[right] - quotes[left])
    return indexed.withColumn(
        output_col, F.when(target_years.isNotNull(), interpolated)
    ).drop("_passed")


def interpolate_linear(curves: DataFrame, maturities: Sequence[float]) -> DataFrame:
    """Linearly interpolate each curve at the given maturities."""
    interpolated = with_linear_yield(
        explode_maturities(curves, maturities), F.col("maturity_years"), "yield"
    )
    return interpolated.select(
        *CURVE_DAY_KEYS, "maturity_years", "yield", "point_count"
    )


def interpolate_spline(curves: DataFrame, maturities: Sequence[float]) -> DataFrame:
    """Evaluate each curve's natural cubic spline at ``maturities``, with flat extrapolation."""
    targets = np.array(maturities, float)
    solved = solve_curves(
        curves,
        lambda years, quotes: quotes @ _spline_weights(years, targets).T,
        keep=[*CURVE_DAY_KEYS, "point_count"],
    )
    fitted_yield = F.col("solution")[F.col("slot")].alias("yield")
    exploded = explode_maturities(solved, maturities)
    return exploded.select(
        *CURVE_DAY_KEYS, "maturity_years", fitted_yield, "point_count"
    )


def bootstrap_curves(curves: DataFrame, maturities: Sequence[float]) -> DataFrame:
    """Bootstrap discount factors, spot rates and six-month forwards from semiannual par yields.

    Maturities must be multiples of half a year. Rates are compounded semiannually.
    """
    periods = np.array([round(2 * years) for years in maturities])
    if (periods < 1).any() or not np.allclose(periods / 2, maturities):
        raise ValueError("Maturities must be positive multiples of half a year.")

    def solve(years: np.ndarray, quotes: np.ndarray) -> np.ndarray:
        factors = bootstrap_discount_factors(
            years, quotes, periods.max(), per_year=2, accrual=0.5
        )
        return np.hstack([factors[:, periods], factors[:, periods - 1]])

    factor = F.col("solution")[F.col("slot")]
    previous_factor = F.col("solution")[F.col("slot") + len(periods)]
    return explode_maturities(
        solve_curves(curves, solve, keep=CURVE_DAY_KEYS), maturities
    ).select(
        *CURVE_DAY_KEYS,
        "maturity_years",
        factor.alias("discount_factor"),
        (2 * (F.pow(factor, -0.5 / F.col("maturity_years")) - 1)).alias("spot_rate"),
        (2 * (previous_factor / factor - 1)).alias("forward_rate"),
    )


def bootstrap_discount_factors(
    years: np.ndarray,
    par_rates: np.ndarray,
    periods: int,
    per_year: float,
    accrual: float,
) -> np.ndarray:
    """Bootstrap each curve's discount factors for time zero and the next ``periods`` payments.

    Each factor is solved from the earlier ones so that the par bond of that maturity prices at 1.
    The first non-positive or non-finite factor and all later factors are NaN.
    """
    payment_years = np.arange(1, periods + 1) / per_year
    coupons = accrual * linear_weights(years, payment_years) @ par_rates.T
    factors = np.ones((periods + 1, len(par_rates)))
    annuity = np.zeros(len(par_rates))
    for period, coupon in enumerate(coupons, 1):
        factor = (1 - coupon * annuity) / (1 + coupon)
        factors[period] = np.where((factor > 0) & np.isfinite(factor), factor, np.nan)
        annuity += factors[period]
    return factors.T


def compute_carry_and_rolldown(
    curves: DataFrame, horizon: float = 0.25, min_years: float = 1
) -> DataFrame:
    """Compute carry and roll-down over the horizon for maturities of at least ``min_years``.

    Assumes an unchanged curve. Carry is the yield earned above the financing rate, which is the
    yield at the horizon. Roll-down is the decline in yield as the maturity shortens by the horizon.
    Both are in basis points.
    """
    with_financing = with_linear_yield(curves, F.lit(horizon), "financing")
    points = with_financing.select(
        "*", F.inline(F.arrays_zip("years", "quotes")).alias("maturity_years", "yield")
    ).filter(F.col("maturity_years") >= min_years)
    return with_linear_yield(points, F.col("maturity_years") - horizon, "aged").select(
        *CURVE_DAY_KEYS,
        "maturity_years",
        "yield",
        (BP_PER_UNIT * (F.col("yield") - F.col("financing")) * horizon).alias(
            "carry_bp"
        ),
        (BP_PER_UNIT * (F.col("yield") - F.col("aged"))).alias("rolldown_bp"),
    )


def linear_weights(knots: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the matrix that maps knot values to linearly interpolated values at the targets."""
    return np.column_stack(
        [np.interp(targets, knots, basis) for basis in np.eye(len(knots))]
    )


def _spline_weights(knots: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return natural cubic spline weights: linear weights plus a second-derivative correction."""
    linear = linear_weights(knots, targets)
    if len(knots) < 3:
        return linear
    widths = np.diff(knots)
    slope_changes = np.diff(
        np.diff(np.eye(len(knots)), axis=0) / widths[:, None], axis=0
    )
    off_diagonal = np.diag(widths[1:-1], 1)
    second_derivatives = np.linalg.solve(
        (np.diag(2 * (widths[:-1] + widths[1:])) + off_diagonal + off_diagonal.T) / 6,
        slope_changes,
    )
    target_widths = widths[
        np.clip(np.searchsorted(knots, targets) - 1, 0, len(widths) - 1)
    ]
    curvature_weights = (linear**3 - linear) * target_widths[:, None] ** 2 / 6
    return linear + curvature_weights[:, 1:-1] @ second_derivatives
