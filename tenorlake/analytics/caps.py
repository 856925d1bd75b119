"""Value caps and floors on the three-month rate using the Bachelier model with flat volatility.

Forward rates and discount factors are bootstrapped quarterly from each day's mid swap rates. The
first period is excluded because its rate is already fixed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.curves import (
    build_daily_curves,
    bootstrap_discount_factors,
    solve_curves,
)
from tenorlake.analytics.swap_pricing import NOTIONAL
from tenorlake.functions.parsing import is_full_match
from tenorlake.functions.rates import BP_PER_UNIT, tenor_years
from tenorlake.functions.values import is_finite
from tenorlake.operators.latest import latest_values

PERIODS_PER_YEAR = 4

_CURVE_KEYS = ["govt_curve", "curve_type", "date"]
_QUOTE_KEYS = [*_CURVE_KEYS, "tenor", "strike", "instrument_type"]
_VALUATION_METRICS = ("price", "swap_value", "dv01", "vega")


def value_caps_and_floors(quotes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return the latest quote for each cap and floor with its value per 100 notional.

    ``swap_value`` is the value of a payer swap at the strike (cap minus floor). ``dv01`` is the
    gain from a 1 bp increase in all swap rates, and ``vega`` from a 1 bp increase in volatility.
    All metrics are null if the date has no swap rates or they imply non-positive discount factors.
    """
    is_valid_quote = (
        F.col("instrument_type").isin("CAP", "FLOOR")
        & is_full_match("tenor", "[1-9][0-9]?Y")
        & is_finite("strike")
        & (F.col("volatility") > 0)
    )
    curves = build_daily_curves(
        swaps.filter(F.col("quote_type") == "MID"), _CURVE_KEYS, "rate"
    )
    pricing_inputs = {
        # Replace a missing curve with a single NaN rate, which propagates to every metric.
        "years": F.coalesce("years", F.array(F.lit(1.0))),
        "quotes": F.coalesce("quotes", F.array(F.lit(math.nan))),
        "length": tenor_years("tenor"),
        "side": F.when(F.col("instrument_type") == "CAP", 1.0).otherwise(-1.0),
    }
    latest_quotes = latest_values(
        quotes.filter(is_valid_quote), _QUOTE_KEYS, "volatility"
    )
    valuations = solve_curves(
        latest_quotes.join(curves, _CURVE_KEYS, "left").withColumns(pricing_inputs),
        _compute_valuation_metrics,
        keep=latest_quotes.columns,
        settings=["length"],
        terms=["strike", "side", "volatility"],
    )
    metrics = [
        F.col("solution")[i].alias(name) for i, name in enumerate(_VALUATION_METRICS)
    ]
    return valuations.select(*latest_quotes.columns, *metrics)


def _compute_valuation_metrics(
    years: np.ndarray,
    par_rates: np.ndarray,
    length: float,
    strike: np.ndarray,
    side: np.ndarray,
    volatility: np.ndarray,
) -> np.ndarray:
    """Compute ``_VALUATION_METRICS`` for instruments with the same tenor, one row per instrument.

    Intermediate arrays have one column per period.
    """
    periods = round(length * PERIODS_PER_YEAR)
    accrual = 1 / PERIODS_PER_YEAR
    sqrt_expiries = np.sqrt(np.arange(1, periods) * accrual)

    def build_caplet_inputs(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factors = bootstrap_discount_factors(
            years, rates, periods, PERIODS_PER_YEAR, accrual
        )
        forwards = (factors[:, 1:-1] / factors[:, 2:] - 1) / accrual
        return NOTIONAL * accrual * factors[:, 2:], forwards - strike[:, None]

    def price(
        weights: np.ndarray, moneyness: np.ndarray, volatility_bp: np.ndarray
    ) -> np.ndarray:
        std_devs = np.outer(volatility_bp / BP_PER_UNIT, sqrt_expiries)
        return np.vecdot(
            weights, _expected_positive_part(side[:, None] * moneyness, std_devs)
        )

    base = build_caplet_inputs(par_rates)
    bumped = build_caplet_inputs(par_rates + 1 / BP_PER_UNIT)
    base_price = price(*base, volatility)
    dv01 = price(*bumped, volatility) - base_price
    vega = price(*base, volatility + 1) - base_price
    return np.column_stack([base_price, np.vecdot(*base), dv01, vega])


def _expected_positive_part(means: np.ndarray, std_devs: np.ndarray) -> np.ndarray:
    """Return E[max(X, 0)] element-wise for normally distributed X."""
    scaled = means / std_devs / math.sqrt(2)
    erfc_values = np.fromiter(
        map(math.erfc, (-scaled).ravel().tolist()), float, scaled.size
    )
    density = np.exp(-(scaled**2)) / math.sqrt(2 * math.pi)
    return means * erfc_values.reshape(scaled.shape) / 2 + std_devs * density
