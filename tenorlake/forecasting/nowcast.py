"""Nowcast each economic observation using only data published before its first release.

A single regression is fitted across all series. Changes are scaled by each series' recent median
absolute change, so that series in different units can be pooled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import history_window
from tenorlake.analytics.vintages import (
    OBSERVATION_KEYS,
    get_first_releases,
    with_value_as_of,
)
from tenorlake.forecasting.linear import train_regression
from tenorlake.lake.store import Lake
from tenorlake.operators.projection import with_columns_once

MODEL_TABLE = "analytics.nowcast_model"
FEATURES = ("last_step", "step_before", "mean_step", "revision")
RECENT_STEPS = 12

# A change above this multiple of typical_step is treated as a data error or a rebasing.
_STRUCTURAL_BREAK_THRESHOLD = 10


def nowcast(lake: Lake, economic_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on vintages released before ``cutoff`` and predict first releases on or after it.

    ``naive`` is the baseline forecast: the first-release value of the previous observation.
    """
    pre_cutoff_df = build_examples(economic_df.filter(F.col("realtime_start") < cutoff))
    train_df = pre_cutoff_df.filter(F.col("typical_step") > 0)
    model = train_regression(
        train_df, FEATURES, _scale_by_typical_step(F.col("actual") - F.col("naive"))
    )
    model.save(lake, MODEL_TABLE)
    prediction = F.col("naive") + F.col("typical_step") * model.score()
    return (
        build_examples(economic_df)
        .filter(F.col("release_date") >= cutoff)
        .select(
            *OBSERVATION_KEYS,
            "release_date",
            "actual",
            "naive",
            prediction.alias("nowcast"),
        )
    )


def build_examples(economic_df: DataFrame) -> DataFrame:
    """Build point-in-time features for each first release published after its predecessor.

    The features are recent changes between first releases and the revision to the previous
    observation, all as of the day before the release.
    """
    window = history_window("series_id", day="observation_date")
    # The frame is twice as long as needed, as some earlier periods may still be unpublished.
    lookback_window = window.rowsBetween(-2 * (RECENT_STEPS + 1), -1)
    prior_releases = F.filter(
        "earlier", lambda release: release["release_date"] < F.col("release_date")
    )
    releases_df = (
        get_first_releases(economic_df)
        .select(
            *OBSERVATION_KEYS,
            "release_date",
            F.date_sub("release_date", 1).alias("eve"),
            F.col("value").alias("actual"),
            F.lag("value").over(window).alias("naive"),
            F.lag("observation_date").over(window).alias("previous_observation"),
            F.lag("release_date").over(window).alias("previous_release"),
            F.collect_list(F.struct("release_date", "value"))
            .over(lookback_window)
            .alias("earlier"),
        )
        .filter(F.col("previous_release") < F.col("release_date"))
        .withColumn(
            "levels", F.slice(F.reverse(prior_releases["value"]), 1, RECENT_STEPS + 1)
        )
    )
    with_diffs_df = with_columns_once(
        releases_df, {"steps": _differences(F.col("levels"))}
    )
    with_scale_df = with_columns_once(
        with_diffs_df, {"typical_step": _median_abs_step(F.col("steps"))}
    )
    return with_value_as_of(
        with_scale_df, economic_df, "previous_observation", "eve", "revised"
    ).select(
        *OBSERVATION_KEYS,
        "release_date",
        "actual",
        "naive",
        "typical_step",
        _scale_by_typical_step(F.get("steps", 0)).alias("last_step"),
        _scale_by_typical_step(F.get("steps", 1)).alias("step_before"),
        _array_mean(F.transform("steps", _scale_by_typical_step)).alias("mean_step"),
        _scale_by_typical_step(F.col("revised") - F.col("naive")).alias("revision"),
    )


def _differences(levels_newest_first: Column) -> Column:
    lagged_levels = F.slice(levels_newest_first, 2, RECENT_STEPS)
    return F.transform(lagged_levels, lambda level, i: levels_newest_first[i] - level)


def _median_abs_step(steps: Column) -> Column:
    """Return the lower median of the absolute non-zero changes, which is robust to an outlier."""
    abs_steps = F.sort_array(F.transform(F.array_remove(steps, 0.0), F.abs))
    median_index = F.floor((F.size(F.array_remove(steps, 0.0)) - 1) / 2).cast("int")
    return F.coalesce(F.get(abs_steps, median_index), F.lit(0.0))


def _array_mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.greatest(F.size(values), F.lit(1))


def _scale_by_typical_step(difference: Column) -> Column:
    """Divide by ``typical_step``, returning zero for an undefined ratio or a structural break."""
    scaled = F.try_divide(difference, "typical_step")
    return F.when(F.abs(scaled) <= _STRUCTURAL_BREAK_THRESHOLD, scaled).otherwise(0.0)
