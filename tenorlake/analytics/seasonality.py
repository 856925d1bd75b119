"""Calendar effects in daily yield changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import (
    CURVE_POINT_KEYS,
    history_window,
    change,
    get_yield_history,
)
from tenorlake.functions.rates import to_basis_points

_WEDNESDAY, _FRIDAY = 2, 4


def standard_effects() -> dict[str, Column]:
    """Return a date predicate per effect. Month end is the last three weekdays, ignoring holidays."""
    day = F.col("date")
    month = F.month("date")
    last_day = F.last_day("date")
    last_weekday = F.date_sub(
        last_day, F.greatest(F.weekday(last_day) - _FRIDAY, F.lit(0))
    )
    lookback_days = F.when(F.weekday(last_weekday) < _WEDNESDAY, 4).otherwise(2)
    is_month_end = (F.weekday(day) <= _FRIDAY) & (
        day >= F.date_sub(last_weekday, lookback_days)
    )
    return {
        "MONTH_END": is_month_end,
        "QUARTER_END": is_month_end & (month % 3 == 0),
        "JANUARY": month == 1,
        "SUMMER": month.isin(7, 8),
        "YEAR_END": month.isin(11, 12),
    }


def compute_calendar_effects(
    yields: DataFrame, effects: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compare each curve point's mean daily change on an effect's dates with all other dates.

    ``t_statistic`` is from Welch's t-test. It is null if either sample has fewer than two changes
    or both have zero variance.
    """
    effects = effects or standard_effects()
    change_bp = to_basis_points(change("yield", history_window(*CURVE_POINT_KEYS)))
    effect_flags = [
        F.struct(F.lit(name).alias("effect"), predicate.alias("on"))
        for name, predicate in effects.items()
    ]
    effect_bp = F.when(F.col("on"), F.col("move"))
    other_bp = F.when(~F.col("on"), F.col("move"))
    std_error = F.sqrt(
        sum(
            F.try_divide(F.var_samp(sample), F.count(sample))
            for sample in (effect_bp, other_bp)
        )
    )
    has_variance = (F.min(effect_bp) < F.max(effect_bp)) | (
        F.min(other_bp) < F.max(other_bp)
    )
    return (
        get_yield_history(yields)
        .withColumn("move", change_bp)
        .select(*CURVE_POINT_KEYS, "move", F.inline(F.array(*effect_flags)))
        .groupBy(*CURVE_POINT_KEYS, "effect")
        .agg(
            F.count(effect_bp).alias("day_count"),
            F.avg(effect_bp).alias("mean_bp"),
            F.count(other_bp).alias("other_count"),
            F.avg(other_bp).alias("other_mean_bp"),
            F.when(
                has_variance, (F.avg(effect_bp) - F.avg(other_bp)) / std_error
            ).alias("t_statistic"),
        )
        .filter(F.col("day_count") > 0)
    )
