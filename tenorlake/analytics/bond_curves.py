"""Fit a daily Nelson-Siegel zero curve to each market's bond prices.

Near the current estimate, a bond's pricing error divided by its duration is linear in the three
betas. Each Gauss-Newton step is therefore a linear regression per market and date, which Spark
aggregates from one row per bond without collecting a market's bonds into a single task. Each bond
starts from a flat curve at its own yield, which is close enough to converge in one more iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.bonds import PAYMENT_TERMS, Payments, with_accrual, with_yields
from tenorlake.analytics.curve_fitting import DIEBOLD_LI_TAU, loadings
from tenorlake.functions.rates import BP_PER_UNIT
from tenorlake.operators.conform import union_by_name
from tenorlake.operators.regression import least_squares
from tenorlake.operators.vectorized import apply_kernel
from tenorlake.session import materialize

MARKET_DAY_KEYS = ["govt_curve", "date"]
# The yield impact of a price tick is inversely proportional to time to maturity. Below this
# threshold tick noise dominates, so the weight scales with the square of time to maturity.
FULL_WEIGHT_DAYS = 90
# Shrinks slope and curvature toward zero on dates when all bonds have similar maturities. Equals
# the squared ratio of a typical yield error (4 bp) to a typical slope (200 bp).
RIDGE_PENALTY = 4e-4

_BETA_COLUMNS = ["beta0", "beta1", "beta2"]
_QUOTE_COLUMNS = ["cusip", *MARKET_DAY_KEYS, "price_dirty", "weight"]


def fit_zero_curves(
    quotes: DataFrame,
    bonds: DataFrame,
    tau: float = DIEBOLD_LI_TAU,
    iterations: int = 2,
    min_bonds: int = 3,
    ridge: float = RIDGE_PENALTY,
    full_weight_days: int = FULL_WEIGHT_DAYS,
) -> DataFrame:
    """Return each quote with its fitted daily betas, ``model_price``, errors and ``status``.

    Zero rates are continuously compounded. A positive ``yield_error_bp`` indicates a cheap bond.
    Quotes used in the fit are FITTED. NO_YIELD quotes have no yield in a plausible range and are
    priced but excluded from the fit. The other statuses explain a missing price: TOO_FEW_BONDS on
    that date, NO_TERMS in ``bonds``, NO_MARKET or MATURED.
    """
    days_to_maturity = F.datediff("maturity_date", "date")
    exclusion_reason = (
        F.when(F.isnull("maturity_date"), "NO_TERMS")
        .when(F.isnull("govt_curve"), "NO_MARKET")
        .when(days_to_maturity <= 0, "MATURED")
    )
    with_terms = quotes.join(bonds, "cusip", "left")
    with_status = materialize(
        with_terms.withColumn("status", exclusion_reason), "bond-quotes"
    )
    weighted = with_status.withColumn(
        "weight", F.least(days_to_maturity / full_weight_days, F.lit(1.0)) ** 2
    )
    accrued = with_accrual(weighted.filter(F.isnull("status")))
    bond_yields = with_yields(
        accrued, [*_QUOTE_COLUMNS, *PAYMENT_TERMS], {"yield": "price_clean"}
    )
    fit_weight = F.when(F.isnotnull("yield"), F.col("weight")).otherwise(0.0)
    active_quotes = materialize(
        bond_yields.withColumn("weight", fit_weight), "bond-yields"
    )

    initial_betas = {
        "beta0": 2 * F.log1p(F.col("yield") / 2),
        "beta1": F.lit(0.0),
        "beta2": F.lit(0.0),
    }
    priced = _price_on_curve(active_quotes.withColumns(initial_betas), tau)
    features = ["on_slope", "on_hump"]
    weight = F.col("weight")
    for _ in range(iterations):
        fit_quotes = priced.filter(weight > 0)
        fits = least_squares(
            fit_quotes, MARKET_DAY_KEYS, features, "implied_rate", ridge, weight
        )
        betas = fits.filter(F.col("row_count") >= min_bonds).select(
            *MARKET_DAY_KEYS, "intercept", F.col("slopes")[0], F.col("slopes")[1]
        )
        with_betas = active_quotes.join(
            betas.toDF(*MARKET_DAY_KEYS, *_BETA_COLUMNS), MARKET_DAY_KEYS, "left"
        )
        priced = _price_on_curve(with_betas, tau)

    status = F.when(F.isnull("beta0"), "TOO_FEW_BONDS").when(weight == 0, "NO_YIELD")
    pricing_errors = priced.select(
        *_QUOTE_COLUMNS,
        F.when(F.isnotnull("beta0"), float(tau)).alias("tau"),
        *_BETA_COLUMNS,
        "model_price",
        (F.col("price_dirty") - F.col("model_price")).alias("price_error"),
        (BP_PER_UNIT * F.col("yield_error")).alias("yield_error_bp"),
        status.otherwise("FITTED").alias("status"),
    )
    unpriced = with_status.filter(F.isnotnull("status")).select(
        "cusip", *MARKET_DAY_KEYS, "status"
    )
    return union_by_name([pricing_errors, unpriced])


def summarize_fits(priced: DataFrame) -> DataFrame:
    """Return the curve parameters (if FITTED) and fit metrics per market and quote date."""
    is_fitted = F.col("status") == "FITTED"
    weight = F.when(is_fitted, F.col("weight"))
    yield_mse = F.sum(weight * F.col("yield_error_bp") ** 2) / F.sum(weight)
    return (
        priced.filter(F.isnotnull("govt_curve"))
        .groupBy(*MARKET_DAY_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in ("tau", *_BETA_COLUMNS)],
            F.count("*").alias("quote_count"),
            F.count_if(is_fitted).alias("bond_count"),
            F.sqrt(F.avg(F.when(is_fitted, F.col("price_error") ** 2))).alias(
                "price_rmse"
            ),
            F.sqrt(yield_mse).alias("yield_rmse_bp"),
            F.when(F.bool_or(is_fitted), "FITTED")
            .otherwise("TOO_FEW_BONDS")
            .alias("status"),
        )
    )


def _price_on_curve(quotes: DataFrame, tau: float) -> DataFrame:
    """Price each bond from its row's betas and compute the inputs for the next regression.

    ``on_slope`` and ``on_hump`` are the duration-weighted average loadings over the cash flows.
    ``implied_rate`` is the duration-weighted average zero rate that would match the market price.
    """

    def price_bonds(
        dirty_price: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        betas = np.column_stack(columns[:3])
        payments = Payments(*columns[3:])
        years = payments.times / 2
        basis = loadings(years, [tau])
        present_values = payments.amounts * np.exp(
            -years * np.vecdot(basis, payments.each(betas))
        )
        model_price = payments.total(present_values)
        sensitivities = payments.total((present_values * years)[:, None] * basis)
        avg_loadings = sensitivities / sensitivities[:, :1]
        yield_error = (
            np.log(model_price / dirty_price) * model_price / sensitivities[:, 0]
        )
        implied_rate = np.vecdot(avg_loadings, betas) + yield_error
        return (
            model_price,
            yield_error,
            avg_loadings[:, 1],
            avg_loadings[:, 2],
            implied_rate,
        )

    return apply_kernel(
        quotes,
        price_bonds,
        ["price_dirty", *_BETA_COLUMNS, *PAYMENT_TERMS],
        "model_price double, yield_error double, on_slope double, on_hump double, "
        "implied_rate double",
        keep=[*_QUOTE_COLUMNS, *_BETA_COLUMNS],
    )
