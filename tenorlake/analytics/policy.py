"""Central bank rate decisions and yield reactions around meetings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.histories import CURVE_POINT_KEYS
from tenorlake.functions.rates import to_basis_points
from tenorlake.functions.values import all_not_null, is_finite


def derive_rate_decisions(meetings: DataFrame) -> DataFrame:
    """Compute each meeting's ``rate_change`` in basis points and fill in missing decision types.

    There is at most one meeting a day, so the unpartitioned window is cheap.
    """
    preceding_window = Window.orderBy("meeting_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_rate = F.last("target_rate", ignorenulls=True).over(preceding_window)
    has_changed = F.col("rate_change") != 0
    derived_type = F.when(has_changed, "RATE_CHANGE").when(~has_changed, "NO_CHANGE")
    with_changes = meetings.withColumn(
        "rate_change", to_basis_points(F.col("target_rate") - previous_rate)
    )
    return with_changes.select(
        "meeting_date",
        F.coalesce("decision_type", derived_type).alias("decision_type"),
        "target_rate",
        "rate_change",
        "dot_plot_median",
    )


def compute_meeting_reactions(
    meetings: DataFrame, yields: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Compute the yield change of each curve point around each meeting.

    The last yield before the meeting is compared with the first on or after it. Both must be within
    ``tolerance_days``. Exploding those dates turns the range join into an equi-join, and a single
    aggregation then selects both the nearest date and its latest load.
    """
    candidate_dates = meetings.select(
        "meeting_date",
        F.explode(F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days))).alias(
            "offset"
        ),
    ).withColumn("date", F.date_add("meeting_date", "offset"))

    def get_nearest_quote(condition: Column) -> Column:
        quote = F.struct(
            (-F.abs("offset")).alias("closeness"), "_loaded_at", "yield", "date"
        )
        return F.max(F.when(condition, quote))

    is_before = F.col("offset") < 0
    return (
        yields.filter(all_not_null(*CURVE_POINT_KEYS) & is_finite("yield"))
        .join(candidate_dates, "date")
        .groupBy("meeting_date", *CURVE_POINT_KEYS)
        .agg(
            get_nearest_quote(is_before).alias("before"),
            get_nearest_quote(~is_before).alias("after"),
        )
        .filter(all_not_null("before", "after"))
        .select(
            "meeting_date",
            *CURVE_POINT_KEYS,
            F.col("before.date").alias("before_date"),
            F.col("after.date").alias("after_date"),
            to_basis_points(F.col("after.yield") - F.col("before.yield")).alias(
                "reaction_bp"
            ),
        )
    )
