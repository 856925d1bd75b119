"""Predict each market series' one-month forward return and rank the series by it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.histories import history_window, change, get_market_history
from tenorlake.forecasting.linear import train_regression
from tenorlake.functions.rates import clip
from tenorlake.lake.store import Lake
from tenorlake.operators.ranking import with_positions
from tenorlake.session import materialize

MODEL_TABLE = "analytics.forward_return_model"
QUALITY = "analytics.forward_return_quality"

HORIZON = 20
LOOKBACKS = (5, 10, 20, 40, 60)
FEATURES = tuple(f"return_{lookback}" for lookback in LOOKBACKS)

# Series near zero have extreme log returns that would dominate a least-squares fit.
_RETURN_CAP = 0.15


def rank_by_predicted_return(
    lake: Lake, market_df: DataFrame, cutoff: date, num_quantiles: int = 5
) -> DataFrame:
    """Train on returns known before ``cutoff``, then rank the series for each date on or after it.

    ``quintile`` runs from 1 (the date's lowest predictions) to ``num_quantiles``. Stores the model
    and its holdout error metrics.
    """
    examples_df = materialize(build_examples(market_df), "return-examples")
    train_df = examples_df.filter(F.col("outcome_date") < cutoff)
    model = train_regression(train_df, FEATURES, _clip_return(F.col("forward_return")))
    model.save(lake, MODEL_TABLE)
    predictions_df = examples_df.filter(F.col("date") >= cutoff).select(
        "series_id", "date", "forward_return", model.score().alias("predicted_return")
    )
    lake.store(QUALITY, evaluate_regression(predictions_df))

    ranked_df = with_positions(
        predictions_df, ["date"], ["predicted_return", "series_id"]
    )
    quantile = 1 + F.floor(num_quantiles * F.col("position") / F.col("group_size"))
    return ranked_df.select(
        *predictions_df.columns, quantile.cast("int").alias("quintile")
    )


def build_examples(market_df: DataFrame) -> DataFrame:
    """Compute trailing and forward log returns over positive values, dropping incomplete rows."""
    window = history_window("series_id")
    return_cols = [
        _clip_return(change("log", window, lookback)).alias(f"return_{lookback}")
        for lookback in LOOKBACKS
    ]
    return (
        get_market_history(market_df)
        .filter(F.col("value") > 0)
        .withColumn("log", F.log("value"))
        .select(
            "series_id",
            "date",
            F.lead("date", HORIZON).over(window).alias("outcome_date"),
            F.log(F.lead("value", HORIZON).over(window) / F.col("value")).alias(
                "forward_return"
            ),
            *return_cols,
        )
        .dropna()
    )


def evaluate_regression(predictions_df: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the model and for a zero-return baseline."""
    actual = F.col("forward_return")
    error = actual - F.col("predicted_return")
    return predictions_df.agg(
        F.count("*").alias("example_count"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(F.abs(actual)).alias("zero_mean_absolute_error"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
        F.sqrt(F.avg(actual**2)).alias("zero_rmse"),
    )


def _clip_return(log_return: Column) -> Column:
    return clip(log_return, -_RETURN_CAP, _RETURN_CAP)
