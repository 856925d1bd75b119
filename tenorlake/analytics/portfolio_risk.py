"""Historical-simulation risk for a portfolio of 100 face of every outstanding bond in a market.

Each bond is discounted at its curve's yield for its time to maturity. Each scenario applies one
historical daily change to that yield and fully revalues the portfolio's cash flows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.bonds import FACE, YIELD_RANGE
from tenorlake.analytics.histories import history_window
from tenorlake.functions.daycount import coupon_date, coupons_after
from tenorlake.functions.rates import DAYS_PER_YEAR, TRADING_DAYS_PER_YEAR
from tenorlake.operators.vectorized import RaggedArray, apply_kernel
from tenorlake.session import materialize

_REPORT_KEYS = ["govt_curve", "date"]
_HOLDINGS_COLUMNS = [
    "lives",
    "bond_counts",
    "coupons",
    "payment_counts",
    "payment_days",
]
_CURVE_HISTORY_COLUMNS = ["point_counts", "years", "quotes"]
_PAYMENTS_PER_CHUNK = 512


def compute_month_end_risk(
    bonds: DataFrame,
    curves: DataFrame,
    scenario_count: int = TRADING_DAYS_PER_YEAR,
    tail_size: int = 3,
) -> DataFrame:
    """Compute portfolio value and one-day risk per market on the last curve date of each month.

    ``var_99`` is the minimum of the ``tail_size`` largest losses, and ``expected_shortfall`` is
    their mean. Both are null until the curve has ``scenario_count`` daily changes. Any metric that
    depends on a yield outside ``YIELD_RANGE`` is null.
    """
    curve_window = history_window("govt_curve")
    month_end = F.last_day("date")
    numbered = curves.withColumnRenamed("curve_type", "govt_curve").withColumns(
        {
            "step": F.row_number().over(curve_window),
            "ends_month": ~month_end.eqNullSafe(F.lead(month_end).over(curve_window)),
        }
    )
    daily_curves = materialize(numbered, "curve-days")
    report_dates = daily_curves.filter("ends_month").select(
        *_REPORT_KEYS, F.col("step").alias("last_step")
    )

    def compute_batch_risk(*columns: RaggedArray) -> np.ndarray:
        rows = zip(*(column.rows() for column in columns), strict=True)
        return np.array(
            [
                _compute_risk_metrics(
                    _revalue_portfolio(*row), scenario_count, tail_size
                )
                for row in rows
            ]
        ).T

    # Rows are few but compute-heavy, so repartition across all cores regardless of data size.
    portfolios = (
        _aggregate_holdings(bonds, report_dates)
        .join(
            _collect_recent_curves(daily_curves, report_dates, scenario_count),
            _REPORT_KEYS,
        )
        .repartition(bonds.sparkSession.sparkContext.defaultParallelism)
    )
    return apply_kernel(
        portfolios,
        compute_batch_risk,
        [*_HOLDINGS_COLUMNS, *_CURVE_HISTORY_COLUMNS],
        "portfolio_value double, var_99 double, expected_shortfall double",
        keep=[*_REPORT_KEYS, "bond_count"],
        rows_per_call=64,
    )


def _aggregate_holdings(bonds: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Aggregate each report's holdings by maturity, bounding array sizes by the number of dates."""
    payment_count = coupons_after("date", "maturity_date")
    holding = F.struct(
        F.datediff("maturity_date", "date").alias("lives"),
        "bond_counts",
        "coupons",
        payment_count.alias("payment_counts"),
        F.transform(
            F.sequence(F.lit(0), payment_count - 1),
            lambda periods_back: F.datediff(
                coupon_date("maturity_date", periods_back), "date"
            ),
        ).alias("payment_days"),
    )
    return (
        bonds.join(report_dates, "govt_curve")
        .filter(
            (F.col("issue_date") <= F.col("date"))
            & (F.col("date") < F.col("maturity_date"))
        )
        .groupBy(*_REPORT_KEYS, "maturity_date")
        .agg(F.count("*").alias("bond_counts"), F.sum("coupon").alias("coupons"))
        .groupBy(*_REPORT_KEYS)
        .agg(
            F.sum("bond_counts").alias("bond_count"),
            F.collect_list(holding).alias("held"),
        )
        .select(
            *_REPORT_KEYS, "bond_count", *(f"held.{name}" for name in _HOLDINGS_COLUMNS)
        )
        .withColumn("payment_days", F.flatten("payment_days"))
    )


def _collect_recent_curves(
    daily_curves: DataFrame, report_dates: DataFrame, scenario_count: int
) -> DataFrame:
    """Flatten each report's curve and the previous ``scenario_count`` into arrays, oldest first."""
    curve = F.struct("step", "point_count", "years", "quotes")
    return (
        daily_curves.drop("date")
        .join(report_dates, "govt_curve")
        .filter((F.col("last_step") - F.col("step")).between(0, scenario_count))
        .groupBy(*_REPORT_KEYS)
        .agg(F.sort_array(F.collect_list(curve)).alias("past"))
        .select(
            *_REPORT_KEYS,
            "past.point_count",
            F.flatten("past.years"),
            F.flatten("past.quotes"),
        )
        .toDF(*_REPORT_KEYS, *_CURVE_HISTORY_COLUMNS)
    )


def _revalue_portfolio(
    days_to_maturity: np.ndarray,
    bond_counts: np.ndarray,
    coupons: np.ndarray,
    payment_counts: np.ndarray,
    payment_days: np.ndarray,
    point_counts: np.ndarray,
    years: np.ndarray,
    quotes: np.ndarray,
) -> np.ndarray:
    """Return a portfolio's base value, followed by its value in each scenario."""
    split_indices = np.cumsum(point_counts)[:-1]
    years_to_maturity = days_to_maturity / DAYS_PER_YEAR
    curve_history = zip(
        np.split(years, split_indices), np.split(quotes, split_indices), strict=True
    )
    yield_history = np.array(
        [np.interp(years_to_maturity, *curve) for curve in curve_history]
    )
    yields = yield_history[-1] + np.diff(
        yield_history, axis=0, prepend=yield_history[:1]
    )
    in_range = (yields >= YIELD_RANGE[0]) & (yields <= YIELD_RANGE[1])
    daily_rates = np.where(
        in_range, 2 * np.log1p(yields / 2) / DAYS_PER_YEAR, np.nan
    ).T.copy()

    holding_idx = np.repeat(np.arange(len(days_to_maturity)), payment_counts)
    cash_flows = coupons[holding_idx] + FACE * bond_counts[holding_idx] * (
        payment_days == days_to_maturity[holding_idx]
    )
    values = np.zeros(len(yields))
    for start in range(0, len(cash_flows), _PAYMENTS_PER_CHUNK):
        chunk = slice(start, start + _PAYMENTS_PER_CHUNK)
        values += cash_flows[chunk] @ np.exp(
            daily_rates[holding_idx[chunk]] * -payment_days[chunk, None]
        )
    return values


def _compute_risk_metrics(
    values: np.ndarray, scenario_count: int, tail_size: int
) -> tuple[float, float, float]:
    losses = values[0] - values[1:]
    if len(losses) < scenario_count or np.isnan(losses).any():
        return values[0], np.nan, np.nan
    tail_losses = np.sort(losses)[-tail_size:]
    return values[0], tail_losses[0], tail_losses.mean()
