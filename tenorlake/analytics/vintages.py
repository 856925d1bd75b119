"""Point-in-time queries on economic series. A vintage is one published value of one observation.

Only the release date determines when a value became known. The stored ``realtime_end`` reflects
the provider's view at load time, and ``_loaded_at`` is only used to deduplicate a release.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import history_window
from tenorlake.functions.daycount import months_apart
from tenorlake.functions.periods import OPEN_END_DATE
from tenorlake.functions.values import all_not_null, is_finite
from tenorlake.operators.latest import greatest_by, latest_values

OBSERVATION_KEYS = ("series_id", "observation_date")
VINTAGE_KEYS = (*OBSERVATION_KEYS, "realtime_start")


def build_validity_intervals(economic: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals, ending each vintage the day before the next release.

    The latest vintage is open-ended and flagged as current.
    """
    release_window = history_window(*OBSERVATION_KEYS, day="realtime_start")
    next_release = F.lead("realtime_start").over(release_window)
    return latest_values(economic, VINTAGE_KEYS, "value").select(
        *VINTAGE_KEYS,
        F.coalesce(F.date_sub(next_release, 1), F.lit(OPEN_END_DATE)).alias(
            "realtime_end"
        ),
        "value",
        F.row_number().over(release_window).alias("vintage_no"),
        next_release.isNull().alias("is_current"),
    )


def get_first_releases(
    economic: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``release_date`` and ``value`` of each observation's first release."""
    keys = [*extra_keys, *OBSERVATION_KEYS]
    valid_vintages = _filter_valid_vintages(economic).filter(all_not_null(*keys))
    earliest_first = (-F.unix_date("realtime_start")).alias("_earliest")
    first_releases = greatest_by(
        valid_vintages, keys, [earliest_first, "_loaded_at", "value", "realtime_start"]
    )
    return first_releases.select(
        *keys, F.col("realtime_start").alias("release_date"), "value"
    )


def get_snapshot(economic: DataFrame, as_of: date) -> DataFrame:
    """Return each observation's latest value and release date as of the given date."""
    released = _filter_valid_vintages(economic).filter(F.col("realtime_start") <= as_of)
    latest = greatest_by(
        released, OBSERVATION_KEYS, ["realtime_start", "_loaded_at", "value"]
    )
    return latest.select(*OBSERVATION_KEYS, "value", "realtime_start")


def with_value_as_of(
    df: DataFrame,
    economic: DataFrame,
    observation_date_col: str,
    as_of_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value of each row's series for ``observation_date_col``, as known on ``as_of_col``."""
    intervals = (
        build_validity_intervals(economic)
        .select(F.struct("*").alias("_known"))
        .hint("merge")
    )
    join_condition = (
        (F.col("series_id") == F.col("_known.series_id"))
        & (F.col(observation_date_col) == F.col("_known.observation_date"))
        & F.col(as_of_col).between(
            F.col("_known.realtime_start"), F.col("_known.realtime_end")
        )
    )
    return df.join(intervals, join_condition, "left").select(
        *df.columns, F.col("_known.value").alias(output_col)
    )


def count_revisions(economic: DataFrame) -> DataFrame:
    """Count revised observations per series. Duplicate releases count as rows, not revisions."""
    date_count = F.count("*")
    revised_count = F.count_if("is_revised")
    return (
        economic.filter(all_not_null(*OBSERVATION_KEYS) & is_finite("value"))
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.count("*").alias("rows"),
            (F.min("realtime_start") < F.max("realtime_start")).alias("is_revised"),
        )
        .groupBy("series_id")
        .agg(
            F.sum("rows").alias("row_count"),
            date_count.alias("date_count"),
            revised_count.alias("revised_count"),
            (100 * revised_count / date_count).alias("revised_pct"),
            (F.sum("rows") / date_count).alias("avg_vintages"),
        )
    )


def compute_revision_sizes(economic: DataFrame) -> DataFrame:
    """Compute each observation's revision from first to latest release, and its release lag."""
    revision = F.col("latest_value") - F.col("initial_value")
    return (
        latest_values(economic, VINTAGE_KEYS, "value")
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            F.count("*").alias("vintage_count"),
            F.min("realtime_start").alias("first_release"),
            F.min_by("value", "realtime_start").alias("initial_value"),
            F.max("realtime_start").alias("latest_release"),
            F.max_by("value", "realtime_start").alias("latest_value"),
        )
        .withColumns(
            {
                "revision": revision,
                "revision_pct": F.try_divide(100 * revision, F.abs("initial_value")),
                "release_lag_days": F.datediff("first_release", "observation_date"),
            }
        )
    )


def get_month_end_readings(
    economic: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each series' latest reading as of every month end from ``start_date`` to ``end_date``.

    Readings are ranked by observation date first, so a late revision of an older period never
    replaces a newer observation. Releases are reduced to one per month before forward filling.
    """
    month_count = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    month_offset = months_apart(F.lit(start_date), "realtime_start")
    release_month = F.least(
        F.greatest(month_offset, F.lit(0)), F.lit(month_count)
    ).alias("month")
    reading = F.struct("observation_date", "realtime_start", "_loaded_at", "value")
    latest_reading = F.max(F.col("by_month")[F.col("month")]).over(
        history_window("series_id", day="month")
    )
    return (
        _filter_valid_vintages(economic)
        .groupBy("series_id", release_month)
        .agg(F.max(reading).alias("reading"))
        .groupBy("series_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "reading"))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(month_count - 1))))
        .withColumn("newest", latest_reading)
        .select(
            "series_id",
            F.last_day(F.add_months(F.lit(start_date), "month")).alias("as_of_date"),
            "newest.observation_date",
            "newest.realtime_start",
            "newest.value",
        )
    )


def compute_growth_at_release(economic: DataFrame, months: int = 12) -> DataFrame:
    """Compute each first release's growth over the value ``months`` earlier, as known at release."""
    releases = get_first_releases(economic).withColumn(
        "base", F.add_months("observation_date", -months)
    )
    growth = F.try_divide(
        100 * (F.col("value") - F.col("base_value")), F.abs("base_value")
    )
    with_base_value = with_value_as_of(
        releases, economic, "base", "release_date", "base_value"
    )
    return with_base_value.drop("base").withColumn("growth_pct", growth)


def _filter_valid_vintages(economic: DataFrame) -> DataFrame:
    return economic.filter(all_not_null(*VINTAGE_KEYS) & is_finite("value"))
