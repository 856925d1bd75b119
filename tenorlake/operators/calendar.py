"""Business calendar dimension and business-day arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenorlake.functions.values import all_not_null

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 12, 31)
# Keeps the calendar small enough to sort in a single task and broadcast.
MAX_DAYS = 200_000


class BusinessCalendar:
    """Date dimension from ``first`` through ``last``. Business days are non-holiday weekdays.

    ``holidays`` has one row per ``date``, with its ``holiday_name``. If it is omitted,
    ``is_holiday`` and ``holiday_name`` are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        holidays: DataFrame | None = None,
        first: date = FIRST_DAY,
        last: date = LAST_DAY,
    ) -> None:
        num_days = (last - first).days + 1
        if not 0 < num_days <= MAX_DAYS:
            raise ValueError(f"A calendar holds 1 to {MAX_DAYS} days, not {num_days}.")
        self.first, self.last = first, last
        calendar_df = spark.range(num_days, numPartitions=1).select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
        )
        self._days = _with_business_days(
            _with_attributes(_with_holidays(calendar_df, holidays))
        )

    def table(self) -> DataFrame:
        """Return one row per date. Prior and next business days outside the range are null."""
        return self._days.drop("business_days_so_far")

    def annotate(self, df: DataFrame, day: str, attributes: Sequence[str]) -> DataFrame:
        """Add calendar attributes to each row, with nulls for dates outside the calendar."""
        return self._look_up(df, day, **{name: name for name in attributes})

    def add_business_days(
        self, df: DataFrame, day: str, lag: str, output_col: str
    ) -> DataFrame:
        """Add the ``lag``-th business day after ``day``; for lag 0, the first on or after it."""
        joined_df = self._look_up(
            df, day, _so_far="business_days_so_far", _open="is_business_day"
        )
        offset = F.when((F.col(lag) == 0) & ~F.col("_open"), 1).otherwise(F.col(lag))
        business_days_df = self._days.filter("is_business_day").select(
            F.col("business_days_so_far").alias("_number"),
            F.col("date").alias(output_col),
        )
        join_condition = F.col("_so_far") + offset == F.col("_number")
        return joined_df.join(
            F.broadcast(business_days_df), join_condition, "left"
        ).select(*df.columns, output_col)

    def gaps(self, df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
        """Find ranges of missing business days between each key's consecutive observed dates."""
        candidate_gaps_df = (
            df.filter(all_not_null(*keys) & F.col(day).between(self.first, self.last))
            .select(*keys, day)
            .distinct()
            .withColumn(
                "_previous", F.lag(day).over(Window.partitionBy(*keys).orderBy(day))
            )
            .filter(F.datediff(day, "_previous") > 1)
        )
        gap_starts_df = self._look_up(
            candidate_gaps_df,
            "_previous",
            gap_start="next_business_day",
            _before="business_days_so_far",
        )
        gap_bounds_df = self._look_up(
            gap_starts_df,
            day,
            gap_end="prior_business_day",
            _after="business_days_so_far",
            _open="is_business_day",
        )
        missing_days = F.col("_after") - F.col("_open").cast("int") - F.col("_before")
        return gap_bounds_df.filter(missing_days > 0).select(
            *keys,
            "gap_start",
            "gap_end",
            missing_days.cast("int").alias("missing_days"),
        )

    def _look_up(self, df: DataFrame, day: str, /, **attributes: str) -> DataFrame:
        """Left join the calendar on ``day``, adding columns given as ``alias=calendar_column``."""
        aliased_cols = [
            F.col(source).alias(name) for name, source in attributes.items()
        ]
        calendar_df = self._days.select(F.col("date").alias(day), *aliased_cols)
        return df.join(F.broadcast(calendar_df), day, "left").select(
            *df.columns, *attributes
        )


def _with_holidays(calendar_df: DataFrame, holidays: DataFrame | None) -> DataFrame:
    if holidays is None:
        return calendar_df.withColumns(
            {
                "is_holiday": F.lit(None).cast("boolean"),
                "holiday_name": F.lit(None).cast("string"),
            }
        )
    holiday_flags_df = holidays.select(
        "date", F.lit(True).alias("is_holiday"), "holiday_name"
    )
    return calendar_df.join(holiday_flags_df, "date", "left").fillna(
        {"is_holiday": False}
    )


def _with_attributes(calendar_df: DataFrame) -> DataFrame:
    is_month_end = F.col("date") == F.last_day("date")
    return calendar_df.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.day("date").alias("day"),
        (F.weekday("date") + 1).alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        ((F.weekday("date") < 5) & ~F.col("is_holiday").eqNullSafe(True)).alias(
            "is_business_day"
        ),
        is_month_end.alias("is_month_end"),
        (is_month_end & (F.month("date") % 3 == 0)).alias("is_quarter_end"),
        (is_month_end & (F.month("date") == 12)).alias("is_year_end"),
        "is_holiday",
        "holiday_name",
    )


def _with_business_days(calendar_df: DataFrame) -> DataFrame:
    business_day = F.when(F.col("is_business_day"), F.col("date"))
    preceding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # Use a growing frame in descending order, since Spark recomputes a shrinking frame per row.
    following_window = Window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return calendar_df.withColumns(
        {
            "prior_business_day": F.max(business_day).over(preceding_window),
            "next_business_day": F.min(business_day).over(following_window),
            "business_days_so_far": F.count(business_day).over(Window.orderBy("date")),
        }
    )
