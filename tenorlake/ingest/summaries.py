"""Summary statistics, reconciliation and freshness checks for landed and stored data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.values import all_not_null, finite_or_null, is_finite
from tenorlake.ingest.catalog import get_series_labels
from tenorlake.ingest.feeds import CURVE
from tenorlake.ingest.landed import DateRange, parse_landed
from tenorlake.ingest.marks import get_high_water_marks, is_after_high_water_mark
from tenorlake.operators.latest import greatest_by
from tenorlake.operators.lookup import filter_by_keys
from tenorlake.operators.profile import count_and_date_range
from tenorlake.session import materialize

_WEEKEND_DAYS = 2


def compute_landed_monthly_yields(
    landed: DataFrame, catalog: DataFrame, days: DateRange
) -> DataFrame:
    """Compute the monthly mean yield per curve point over the rows a full load would store.

    Landed data is scanned once and pre-aggregated by series and month before the join.
    """
    curve_keys = ["curve_type", "tenor"]
    month_end = F.when(CURVE.is_valid(days), F.last_day("date")).alias("month_end")
    return (
        CURVE.transform(parse_landed(landed))
        .groupBy("series_id", month_end)
        .agg(
            F.count("yield").alias("yields"),
            F.sum("yield").alias("total"),
            F.bool_or(CURVE.is_corrupt()).alias("is_corrupt"),
        )
        .withColumn(
            "is_corrupt", F.bool_or("is_corrupt").over(Window.partitionBy("series_id"))
        )
        .filter(F.isnotnull("month_end") & ~F.col("is_corrupt"))
        .join(get_series_labels(catalog, CURVE.name, curve_keys).dropna(), "series_id")
        .groupBy(*curve_keys, "month_end")
        .agg(
            F.sum("yields").alias("yield_count"),
            F.try_divide(F.sum("total"), F.sum("yields")).alias("mean_yield"),
        )
    )


def summarize_stored_ranges(
    stored: DataFrame, keys: Sequence[str], value_column: str, scale: int = 1
) -> DataFrame:
    """Return each non-null key's row count, date range, and finite min and max times ``scale``."""
    return (
        stored.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            *count_and_date_range("date"),
            (F.min(finite_or_null(value_column)) * scale).alias("min_value"),
            (F.max(finite_or_null(value_column)) * scale).alias("max_value"),
        )
    )


def reconcile(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each series' new, late, corrected and matching dates relative to the stored table.

    ``incoming`` must have one value per series and date. An update loads only ``new_days``. It
    skips ``late_days``, which fill gaps in stored history, and ``corrected_days``, which differ
    from the latest loaded value. A series with either needs a merge.
    """
    join_keys = ["series_id", "date"]
    incoming = materialize(incoming.select(*join_keys, "value"), "delivered-days")
    order_columns = [F.col("_loaded_at"), finite_or_null("value").alias("stored_value")]
    latest_stored = greatest_by(
        filter_by_keys(stored, incoming.select(*join_keys)), join_keys, order_columns
    )
    is_stored = F.isnotnull("_loaded_at")
    values_match = F.col("value").eqNullSafe(F.col("stored_value"))
    return (
        incoming.join(latest_stored, join_keys, "left")
        .join(get_high_water_marks(stored, ["series_id"], "date"), "series_id", "left")
        .groupBy("series_id")
        .agg(
            F.count_if(is_after_high_water_mark()).alias("new_days"),
            F.count_if(~is_after_high_water_mark() & ~is_stored).alias("late_days"),
            F.count_if(is_stored & ~values_match).alias("corrected_days"),
            F.count_if(values_match).alias("matching_days"),
        )
    )


def check_freshness(
    stored: DataFrame,
    as_of: date,
    max_missed_intervals: int = 3,
    min_repeats: int = 10,
    default_gap_days: int = 7,
) -> DataFrame:
    """Check each stored series for overdue data and unchanging values as of a given date.

    ``is_overdue`` is set when the latest observation is older than ``max_missed_intervals`` times
    the median gap in days, plus a weekend. A series with one value uses ``default_gap_days``, and
    a series with none is overdue unless its values start after ``as_of``. ``is_frozen`` is set
    when the last ``min_repeats`` values are identical.
    """
    series_window = Window.partitionBy("series_id").orderBy("date")
    is_valid = is_finite("value") & F.isnotnull("date")
    # Group invalid and future rows under a null date so their series still appears in the result.
    valid_date = F.when(is_valid & (F.col("date") <= as_of), F.col("date"))
    daily_values = (
        stored.filter(F.isnotnull("series_id"))
        .groupBy("series_id", valid_date.alias("date"))
        .agg(
            F.max(F.struct("_loaded_at", "value"))["value"].alias("value"),
            F.bool_or(is_valid.eqNullSafe(True)).alias("has_values"),
        )
    )
    value_changed = F.isnull("gap") | (
        F.col("value") != F.lag("value").over(series_window)
    )
    max_age_days = (
        max_missed_intervals * F.coalesce("usual_gap_days", F.lit(default_gap_days))
        + _WEEKEND_DAYS
    )
    is_overdue = F.datediff(F.lit(as_of), "last_date") > max_age_days
    return (
        daily_values.withColumn(
            "gap", F.datediff("date", F.lag("date").over(series_window))
        )
        .withColumn(
            "before_move", F.when(value_changed, F.count("gap").over(series_window))
        )
        .groupBy("series_id")
        .agg(
            F.max("date").alias("last_date"),
            F.median("gap").alias("usual_gap_days"),
            (F.count("date") - F.max("before_move")).alias("unchanged_count"),
            F.bool_or("has_values").alias("has_values"),
        )
        .withColumn("is_overdue", F.coalesce(is_overdue, ~F.col("has_values")))
        .withColumn("is_frozen", F.col("unchanged_count") >= min_repeats)
        .drop("has_values")
    )
