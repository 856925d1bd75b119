"""Daily valuations and hedge ratios for standard swaps and European swaptions.

Each swap type is discounted on its own curve, bootstrapped from mid par rates. Payments are
evenly spaced at the convention's frequency, and accrue by the average length of a year under its
day count. Every instrument pays fixed on a notional of 100, struck at its forward rate rounded to
the nearest 25 basis points, as for standardised swaps. Swaptions use the Bachelier model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.curves import (
    build_daily_curves,
    bootstrap_discount_factors,
    linear_weights,
    solve_curves,
    with_linear_yield,
)
from tenorlake.analytics.swaptions import quoted_smiles
from tenorlake.functions.rates import (
    BP_PER_UNIT,
    DAYS_PER_YEAR,
    normal_pdf,
    normal_cdf,
    tenor_years,
)
from tenorlake.operators.asof import asof_join
from tenorlake.session import materialize

NOTIONAL = 100
STRIKE_STEP = 0.0025
SWAP_TENORS = ("2Y", "5Y", "10Y", "30Y")
# Tenor, in years, of the par swap used for hedge ratios.
HEDGE_YEARS = 10
# Maximum discounting horizon in years; curves are not meaningful beyond it.
HORIZON_YEARS = 200
# The first entry of each mapping is the default for a missing or unknown convention.
PAYMENTS_PER_YEAR = {
    "ANNUAL": 1.0,
    "SEMI-ANNUAL": 2.0,
    "QUARTERLY": 4.0,
    "MONTHLY": 12.0,
}
ACCRUAL_PER_YEAR = {
    "ACT/360": DAYS_PER_YEAR / 360,
    "ACT/365": DAYS_PER_YEAR / 365,
    "ACT/ACT": 1.0,
    "30/360": 1.0,
    "30E/360": 1.0,
}

_CURVE_KEYS = ["govt_curve", "curve_type", "date"]
_FIXED_LEG_METRICS = (
    "annuity",
    "forward_rate",
    "bumped_annuity",
    "bumped_forward_rate",
    "hedge_annuity",
)


def value_standard_instruments(
    swaps: DataFrame,
    vols: DataFrame,
    conventions: DataFrame,
    swap_tenors: Sequence[str] = SWAP_TENORS,
) -> DataFrame:
    """Value the standard swaps and one swaption per volatility surface cell, by curve and date.

    ``dv01`` is the gain from a one basis point increase in all par rates. ``hedge_ratio`` is the
    notional of ten-year par receiver swaps that offsets it, per unit of notional. ``delta`` is the
    equivalent amount of the underlying swap, and ``vega`` is the gain from a one basis point
    increase in volatility. Volatility is interpolated at the strike from the market's latest
    surface, dated ``vol_date``. ``is_convention_assumed`` flags swap types without a known
    convention. ``status`` is VALUED, NO_DISCOUNTING or NO_VOLATILITY.
    """
    mid_quotes = swaps.filter(F.col("quote_type") == "MID")
    curves = build_daily_curves(mid_quotes, _CURVE_KEYS, "rate").join(
        conventions, "curve_type", "left"
    )
    frequency, is_frequency_assumed = _resolve_convention(
        "fixed_frequency", PAYMENTS_PER_YEAR
    )
    accrual, is_accrual_assumed = _resolve_convention("day_count", ACCRUAL_PER_YEAR)
    with_conventions = curves.select(
        *_CURVE_KEYS,
        "years",
        "quotes",
        frequency.alias("per_year"),
        accrual.alias("accrual_per_year"),
        (is_frequency_assumed | is_accrual_assumed).alias("is_convention_assumed"),
    )
    instruments = _build_instruments(
        materialize(with_conventions, "swap-curves"), vols, swap_tenors
    )
    solved = solve_curves(
        instruments,
        _compute_fixed_leg_metrics,
        keep=instruments.drop("years", "quotes").columns,
        settings=["per_year", "accrual_per_year", "start", "length"],
    )
    legs = solved.withColumns(
        {name: F.col("solution")[i] for i, name in enumerate(_FIXED_LEG_METRICS)}
    )
    with_strikes = legs.withColumn(
        "strike", F.round(F.col("forward_rate") / STRIKE_STEP) * STRIKE_STEP
    )
    return _with_valuation_metrics(_with_smile_volatility(with_strikes))


def _resolve_convention(
    column: str, mapping: dict[str, float]
) -> tuple[Column, Column]:
    """Return the numeric value of a convention label and whether the default was used."""
    label = F.upper(F.trim(column))
    mapped_value = F.coalesce(
        *(F.when(label == name, value) for name, value in mapping.items())
    )
    return (
        F.coalesce(mapped_value, F.lit(next(iter(mapping.values())))),
        mapped_value.isNull(),
    )


def _build_instruments(
    curves: DataFrame, vols: DataFrame, swap_tenors: Sequence[str]
) -> DataFrame:
    """Build one row per curve and instrument, with the swap's ``start`` and ``length`` in years."""
    smiles = materialize(
        quoted_smiles(vols).withColumnRenamed("date", "vol_date"), "smiles"
    )
    surface_keys = ["govt_curve", "vol_date"]
    with_vol_date = asof_join(
        curves,
        smiles.select(*surface_keys).distinct(),
        ["govt_curve"],
        "date",
        "vol_date",
    )
    vanilla_swaps = curves.withColumn("tenor", F.explode(F.lit(list(swap_tenors))))
    return (
        vanilla_swaps.unionByName(
            with_vol_date.join(smiles, surface_keys), allowMissingColumns=True
        )
        .withColumns(
            {
                "start": F.zeroifnull(tenor_years("expiry")),
                "length": tenor_years("tenor"),
            }
        )
        .withColumn(
            "is_extrapolated", F.col("start") + F.col("length") > F.array_max("years")
        )
    )


def _compute_fixed_leg_metrics(
    years: np.ndarray,
    par_rates: np.ndarray,
    per_year: float,
    accrual_per_year: float,
    start: float,
    length: float,
) -> np.ndarray:
    """Compute one instrument's ``_FIXED_LEG_METRICS`` on curves with the same maturities."""
    if start + length > HORIZON_YEARS:
        return np.full((len(par_rates), len(_FIXED_LEG_METRICS)), np.nan)

    def price_leg(
        rates: np.ndarray, leg_start: float, tenor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        payment_count = max(round(tenor * per_year), 1)
        periods = int(np.ceil((leg_start + tenor) * per_year))
        grid_factors = bootstrap_discount_factors(
            years, rates, periods, per_year, accrual_per_year / per_year
        )
        schedule = np.linspace(leg_start, leg_start + tenor, payment_count + 1)
        discount_factors = np.exp(
            np.log(grid_factors)
            @ linear_weights(np.arange(periods + 1) / per_year, schedule).T
        )
        annuity = (
            accrual_per_year
            * tenor
            / payment_count
            * discount_factors[:, 1:].sum(axis=1)
        )
        return annuity, (discount_factors[:, 0] - discount_factors[:, -1]) / annuity

    bumped = price_leg(par_rates + 1 / BP_PER_UNIT, start, length)
    hedge_annuity, _ = price_leg(par_rates, 0, HEDGE_YEARS)
    return np.column_stack(
        [*price_leg(par_rates, start, length), *bumped, hedge_annuity]
    )


def _with_smile_volatility(instruments: DataFrame) -> DataFrame:
    """Add ``normal_vol_bp`` at the strike, using linear interpolation and flat extrapolation.

    Lognormal quotes are converted using the approximation of Hagan et al. (2002).
    """
    forward = F.col("forward_rate")

    def to_normal_vol(quote: Column) -> Column:
        strike = F.coalesce(quote["rate"], forward + quote["offset"])
        volatility = quote["volatility"]
        geometric_mean = F.when((forward > 0) & (strike > 0), F.sqrt(forward * strike))
        converted = (
            geometric_mean
            * volatility
            * (1 + F.log(F.try_divide(forward, strike)) ** 2 / 24)
        )
        converted *= BP_PER_UNIT / (1 + volatility**2 * F.col("start") / 24)
        normal_vol = F.when(quote["is_normal"], volatility).otherwise(converted)
        return F.struct(strike.alias("at"), normal_vol.alias("normal"))

    points = F.filter(
        F.transform("smile", to_normal_vol), lambda point: point["normal"].isNotNull()
    )
    valid_points = F.when(F.size("points") > 0, F.col("points"))
    curve_columns = {
        "years": valid_points["at"],
        "quotes": valid_points["normal"],
        "point_count": F.size(valid_points),
    }
    smiles = instruments.withColumn("points", F.sort_array(points)).withColumns(
        curve_columns
    )
    return with_linear_yield(smiles, F.col("strike"), "normal_vol_bp")


def _with_valuation_metrics(instruments: DataFrame) -> DataFrame:
    is_swap = F.isnull("expiry")
    std_dev = F.col("normal_vol_bp") / BP_PER_UNIT * F.sqrt("start")

    def compute_pv(annuity_col: str, forward_rate_col: str) -> Column:
        forward_spread = F.col(forward_rate_col) - F.col("strike")
        z_score = forward_spread / std_dev
        option_value = forward_spread * normal_cdf(z_score) + std_dev * normal_pdf(
            z_score
        )
        return (
            NOTIONAL
            * F.col(annuity_col)
            * F.when(is_swap, forward_spread).otherwise(option_value)
        )

    moneyness = (F.col("forward_rate") - F.col("strike")) / std_dev
    vega = (
        NOTIONAL
        * F.col("annuity")
        * F.sqrt("start")
        * normal_pdf(moneyness)
        / BP_PER_UNIT
    )
    hedge_dv01 = NOTIONAL * F.col("hedge_annuity") / BP_PER_UNIT
    status = (
        F.when(F.isnull("annuity") | F.isnull("bumped_annuity"), "NO_DISCOUNTING")
        .when(F.isnull("present_value"), "NO_VOLATILITY")
        .otherwise("VALUED")
    )
    return (
        instruments.withColumn("present_value", compute_pv("annuity", "forward_rate"))
        .withColumn(
            "dv01",
            compute_pv("bumped_annuity", "bumped_forward_rate")
            - F.col("present_value"),
        )
        .select(
            *_CURVE_KEYS,
            F.when(is_swap, "SWAP").otherwise("SWAPTION").alias("instrument"),
            "expiry",
            "tenor",
            "forward_rate",
            "strike",
            "annuity",
            "vol_date",
            "normal_vol_bp",
            "present_value",
            "dv01",
            F.when(is_swap, 1.0).otherwise(normal_cdf(moneyness)).alias("delta"),
            F.when(is_swap, 0.0).otherwise(vega).alias("vega"),
            (F.col("dv01") / hedge_dv01).alias("hedge_ratio"),
            "is_extrapolated",
            "is_convention_assumed",
            status.alias("status"),
        )
    )
