"""Predict whether each yield will be higher a week later."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.histories import (
    CURVE_POINT_KEYS,
    history_window,
    change,
    get_market_history,
    get_yield_history,
)
from tenorlake.analytics.vintages import get_first_releases
from tenorlake.forecasting.linear import train_classifier
from tenorlake.functions.rates import BP_PER_UNIT, clip
from tenorlake.lake.store import Lake
from tenorlake.session import materialize

MODEL_TABLE = "analytics.yield_direction_model"
PREDICTIONS_TABLE = "analytics.yield_direction_predictions"
METRICS_TABLE = "analytics.yield_direction_quality"

HORIZON = 5
LOOKBACKS = (1, 5, 10, 20, 60)
FEATURES = (
    *(f"momentum_{lookback}" for lookback in LOOKBACKS),
    "market_breadth",
    "economic_breadth",
)

# Momentum is capped at this many basis points per sqrt(day), so that a bad quote cannot dominate.
_MOMENTUM_CAP = 25
_SCORE_BINS = 10_000


def predict_direction(
    lake: Lake,
    yields_df: DataFrame,
    market_df: DataFrame,
    economic_df: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on labels known before ``cutoff`` and score every example on or after it.

    Stores the model, predictions and evaluation metrics, and returns the predictions.
    """
    examples_df = materialize(
        build_examples(yields_df, market_df, economic_df), "direction-examples"
    )
    train_df = examples_df.filter(F.col("outcome_date") < cutoff)
    model = train_classifier(train_df, FEATURES, F.col("went_up"))
    model.save(lake, MODEL_TABLE)
    holdout_df = (
        examples_df.filter(F.col("date") >= cutoff)
        .select(
            *CURVE_POINT_KEYS, "date", "went_up", model.probability().alias("prob_up")
        )
        .withColumn("predicted_up", F.col("prob_up") > 0.5)
    )
    predictions_df = lake.store(PREDICTIONS_TABLE, holdout_df)
    lake.store(METRICS_TABLE, evaluate_classifier(predictions_df))
    return predictions_df


def build_examples(
    yields_df: DataFrame, market_df: DataFrame, economic_df: DataFrame
) -> DataFrame:
    """Build features and a label for each observation with enough history and a known outcome.

    The features are yield momentum, the net share of market series that rose over the trailing
    week, and the net share of the previous month's economic releases that rose.
    """
    window = history_window(*CURVE_POINT_KEYS)
    momentum_cols = [
        clip(
            change("yield", window, lookback) * (BP_PER_UNIT / math.sqrt(lookback)),
            -_MOMENTUM_CAP,
            _MOMENTUM_CAP,
        ).alias(f"momentum_{lookback}")
        for lookback in LOOKBACKS
    ]
    yield_features_df = get_yield_history(yields_df).select(
        *CURVE_POINT_KEYS,
        "date",
        F.trunc("date", "month").alias("month"),
        F.lead("date", HORIZON).over(window).alias("outcome_date"),
        (F.lead("yield", HORIZON).over(window) > F.col("yield")).alias("went_up"),
        *momentum_cols,
    )
    # Both breadth tables have at most one row per calendar day, so they are safe to broadcast.
    return (
        yield_features_df.dropna()
        .join(F.broadcast(_compute_market_breadth(market_df)), "date", "left")
        .join(F.broadcast(_compute_economic_breadth(economic_df)), "month", "left")
        .drop("month")
        .fillna(0.0, ["market_breadth", "economic_breadth"])
    )


def evaluate_classifier(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy, majority-class baseline accuracy and ROC AUC.

    AUC is approximated over a fixed number of probability bins to avoid sorting the predictions.
    """
    positives = F.sum("ups")
    negatives = F.sum("downs")
    negatives_below = F.sum("downs").over(Window.orderBy("bin")) - F.col("downs") / 2
    return (
        predictions_df.groupBy(F.floor(F.col("prob_up") * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if("went_up").alias("ups"),
            F.count_if(~F.col("went_up")).alias("downs"),
            F.count_if(F.col("went_up") == F.col("predicted_up")).alias("hits"),
        )
        .withColumn("ordered_pairs", F.col("ups") * negatives_below)
        .agg(
            F.zeroifnull(positives + negatives).alias("example_count"),
            (F.sum("hits") / (positives + negatives)).alias("accuracy"),
            (F.greatest(positives, negatives) / (positives + negatives)).alias(
                "majority_accuracy"
            ),
            F.try_divide(
                F.try_divide(F.sum("ordered_pairs"), positives), negatives
            ).alias("roc_area"),
        )
    )


def _compute_market_breadth(market_df: DataFrame) -> DataFrame:
    direction = F.signum(change("value", history_window("series_id"), HORIZON))
    directions_df = get_market_history(market_df).withColumn("direction", direction)
    return directions_df.groupBy("date").agg(F.avg("direction").alias("market_breadth"))


def _compute_economic_breadth(economic_df: DataFrame) -> DataFrame:
    """Compute monthly breadth, keyed by the month after release to avoid look-ahead bias."""
    release_window = Window.partitionBy("series_id").orderBy(
        "release_date", "observation_date"
    )
    directions_df = get_first_releases(economic_df).withColumn(
        "direction", F.signum(change("value", release_window))
    )
    next_month = F.add_months(F.trunc("release_date", "month"), 1).alias("month")
    return directions_df.groupBy(next_month).agg(
        F.avg("direction").alias("economic_breadth")
    )
