"""Column helpers for tenor parsing, basis point conversion and math shared by rate models."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.functions.parsing import is_full_match
from tenorlake.functions.values import ColumnOrName, as_column

TRADING_DAYS_PER_YEAR = 252
DAYS_PER_YEAR = 365.25
BP_PER_UNIT = 10_000
BP_PER_PERCENT = 100

# Constants of the normal tail approximation 26.2.17 in Abramowitz and Stegun (1964).
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def is_tenor(label: ColumnOrName) -> Column:
    """Return true for a positive whole number of months or years, such as ``3M`` or ``10Y``."""
    return is_full_match(label, "0*+[1-9][0-9]*+[MY]")


def tenor_years(label: ColumnOrName) -> Column:
    """Convert a tenor label to years, or null for invalid labels such as ``10y`` or ``LONG``."""
    label = as_column(label)
    periods = F.left(label, F.length(label) - 1).try_cast("double")
    return F.when(
        is_tenor(label), periods / F.when(label.endswith("M"), 12).otherwise(1)
    )


def round_binary(column: Column, decimals: int) -> Column:
    """Round using binary arithmetic, avoiding the decimal string conversion in Spark's ``round``."""
    scale = float(10**decimals)
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(column * scale) / scale + 0.0


def to_basis_points(difference: Column, per_unit: int = BP_PER_UNIT) -> Column:
    """Convert a rate difference to basis points, rounded to six decimals so equal spreads tie."""
    return round_binary(difference * per_unit, 6)


def dot(left: Iterable[ColumnOrName], right: Iterable[Column | float]) -> Column:
    """Return the dot product of two sequences of equal length."""
    return reduce(
        operator.add, (as_column(a) * b for a, b in zip(left, right, strict=True))
    )


def clip(column: Column, low: Column | float, high: Column | float) -> Column:
    """Clip values to the range ``[low, high]``, preserving nulls."""
    return F.when(column < low, low).when(column > high, high).otherwise(column)


def mean_decay(x: Column) -> Column:
    """Return the mean of exp(-t) over ``[0, x]``, for positive ``x``."""
    return -F.expm1(-x) / x


def normal_pdf(x: Column) -> Column:
    """Return the standard normal probability density."""
    return F.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(x))
    polynomial = reduce(
        lambda acc, coeff: (acc + coeff) * t, reversed(_TAIL_POLYNOMIAL), 0.0
    )
    return 0.5 + F.signum(x) * (0.5 - normal_pdf(x) * polynomial)
