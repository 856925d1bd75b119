"""Backtest a mean-reversion strategy using window functions instead of iterating over dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.histories import history_window
from tenorlake.functions.rates import round_binary


def backtest_mean_reversion(
    spreads: DataFrame,
    keys: Sequence[str],
    score_col: str = "z_score_60d",
    entry: float = 2.0,
) -> DataFrame:
    """Trade against a spread when its absolute z-score exceeds ``entry``, exiting at zero.

    A position is held while the score keeps its sign; null scores are ignored. Each run of the
    same sign therefore has at most one trade, from the first threshold breach to the day after the
    run. Open trades have a null ``exit_date`` and are marked to market on the last date.
    Transaction costs are not modelled.
    """
    window = history_window(*keys)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z_score = round_binary(F.col(score_col), 6)
    observation = F.struct("date", "spread_value")
    sign_changed = ~F.col("sign").eqNullSafe(F.lag("sign").over(window))
    positions = (
        spreads.filter(F.isnotnull("spread_value"))
        .withColumn(
            "sign", F.last(F.signum(z_score), ignorenulls=True).over(cumulative_window)
        )
        .withColumn("turned", sign_changed)
        .withColumn("run", F.count_if("turned").over(cumulative_window))
        .withColumn(
            "entered_run",
            F.max(F.when(F.abs(z_score) > entry, F.col("run"))).over(cumulative_window),
        )
        .withColumn("next", F.lead(observation).over(window))
        .filter(F.col("entered_run") == F.col("run"))
    )
    direction = -F.col("sign").cast("int")
    # Value each position at the next observation, or the current one at the end of the series.
    valuation = F.coalesce("next", observation)
    trades = positions.groupBy(*keys, "run", direction.alias("direction")).agg(
        F.min(observation).alias("first"),
        F.max(valuation).alias("last"),
        F.min(direction * valuation["spread_value"]).alias("worst"),
        F.bool_and(F.isnotnull("next")).alias("is_closed"),
    )
    cost_basis = F.col("direction") * F.col("first.spread_value")
    return trades.select(
        *keys,
        F.col("first.date").alias("entry_date"),
        "direction",
        F.col("first.spread_value").alias("entry_value"),
        F.when(F.col("is_closed"), F.col("last.date")).alias("exit_date"),
        F.datediff("last.date", "first.date").alias("holding_days"),
        (F.col("direction") * F.col("last.spread_value") - cost_basis).alias("pnl"),
        F.least(F.col("worst") - cost_basis, F.lit(0.0)).alias("worst_pnl"),
    )
