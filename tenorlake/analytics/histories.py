"""Deduplicated daily time series used as inputs to all analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorlake.operators.latest import pivot_latest_values, latest_values

CURVE_POINT_KEYS = ("curve_type", "tenor")
CURVE_DAY_KEYS = ("curve_type", "date")


def get_market_history(market: DataFrame) -> DataFrame:
    """Return the latest ``value`` per ``series_id`` and ``date``."""
    return latest_values(market, ["series_id", "date"], "value")


def get_yield_history(yields: DataFrame, tenors: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``yield`` per curve, tenor and date, optionally filtered to ``tenors``."""
    if tenors:
        yields = yields.filter(F.col("tenor").isin(*tenors))
    return latest_values(yields, [*CURVE_POINT_KEYS, "date"], "yield")


def pivot_complete_days(yields: DataFrame, tenors: Sequence[str]) -> DataFrame:
    """Pivot tenors into columns per curve and date, dropping rows with any tenor missing."""
    filtered = yields.filter(F.col("tenor").isin(*tenors))
    return pivot_latest_values(
        filtered, CURVE_DAY_KEYS, "tenor", "yield", {t: t for t in tenors}
    ).dropna()


def history_window(*keys: str, day: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``day`` ascending."""
    return Window.partitionBy(*keys).orderBy(day)


def change(column: str, window: WindowSpec, periods: int = 1) -> Column:
    """Return the difference from the value ``periods`` rows earlier, ignoring date gaps."""
    return F.col(column) - F.lag(column, periods).over(window)


def collect_sorted_arrays(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Collect ``order_col`` and ``value_col`` into arrays per key, sorted by ``order_col``.

    Use only when ``order_col`` is unique within each key and has bounded cardinality, such as the
    dates of a time series or the maturities of a curve.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct(order_col, value_col))).alias(
        "_points"
    )
    # Repartition first: partial aggregation of lists would not reduce the shuffle size.
    aggregated = df.repartition(*keys).groupBy(*keys).agg(sorted_points)
    return aggregated.select(*keys, f"_points.{order_col}", f"_points.{value_col}")
