"""Staging and fact models built on the raw tables, and their data quality tests.

Staging models are views and fact models are materialized tables. None requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.periods import OPEN_END_DATE
from tenorlake.functions.values import all_not_null, is_finite
from tenorlake.lake.store import Lake
from tenorlake.operators.checks import DataTest, failing_values, summarize_tests

STAGED_MARKET = "stg_us_market_data"
STAGED_ECONOMIC = "stg_us_economic_indicators"
ECONOMIC_FACT = "fct_us_economic_indicators"
MARKET_FACT = "fct_us_market_data"
TEST_RESULTS_TABLE = "ops.data_test_results"
TEST_FAILURES_TABLE = "ops.data_test_failures"

COUNTRY = "US"
# Accepted maturities for staged government yields.
EXPECTED_MATURITIES = ("1M", "3M", "6M", "1Y", "2Y", "5Y", "10Y", "30Y")

DATA_TESTS = (
    *(
        DataTest(STAGED_MARKET, column)
        for column in ("date", "country", "maturity", "yield")
    ),
    DataTest(STAGED_MARKET, "country", accepted=(COUNTRY,)),
    DataTest(STAGED_MARKET, "maturity", accepted=EXPECTED_MATURITIES),
    *(
        DataTest(STAGED_ECONOMIC, column)
        for column in ("series_id", "observation_date", "country")
    ),
    DataTest(STAGED_ECONOMIC, "country", accepted=(COUNTRY,)),
    *(DataTest(ECONOMIC_FACT, column) for column in ("series_id", "observation_date")),
)

_VINTAGE_COLUMNS = (
    "series_id",
    "observation_date",
    "value",
    "realtime_start",
    "realtime_end",
)


def stage_market(market: DataFrame, asset_class: str = "TREASURY") -> DataFrame:
    """Select government yields from the scalar market series without rescaling them."""
    return market.filter((F.col("asset_class") == asset_class) & _has_value()).select(
        "date",
        F.lit(COUNTRY).alias("country"),
        "maturity",
        F.col("value").alias("yield"),
        "series_id",
        "indicator",
        "_loaded_at",
    )


def stage_economic(economic: DataFrame) -> DataFrame:
    """Select all vintages that have a series ID, an observation date and a value."""
    return economic.filter(
        all_not_null("series_id", "observation_date") & _has_value()
    ).select(
        *_VINTAGE_COLUMNS,
        F.lit(COUNTRY).alias("country"),
        "indicator",
        "unit",
        "frequency",
        "source",
        "_loaded_at",
    )


def economic_fact(staged: DataFrame) -> DataFrame:
    """Build the economic fact model, flagging vintages with open-ended validity as current."""
    is_current = F.col("realtime_end").eqNullSafe(OPEN_END_DATE).alias("is_current")
    return staged.select(
        *_VINTAGE_COLUMNS,
        "country",
        "indicator",
        "unit",
        "source",
        "frequency",
        is_current,
        "_loaded_at",
    )


def market_fact(market: DataFrame, yields: DataFrame) -> DataFrame:
    """Union scalar series and curve points in long format, with ``unit`` indicating the scale."""
    scalar_series = market.withColumn("unit", F.lit("NATIVE"))
    curve_points = yields.withColumnsRenamed(
        {"yield": "value", "tenor": "maturity"}
    ).withColumns({"unit": F.lit("DECIMAL"), "asset_class": F.lit("TREASURY")})
    return (
        scalar_series.unionByName(curve_points, allowMissingColumns=True)
        .filter(all_not_null("series_id", "date") & is_finite("value"))
        .select(
            "series_id",
            "date",
            "value",
            "unit",
            "asset_class",
            "maturity",
            "curve_type",
            F.lit(COUNTRY).alias("country"),
            "indicator",
            "source",
            "_loaded_at",
        )
    )


def register_view(model: DataFrame, name: str) -> DataFrame:
    """Register a model as a temporary view and return it."""
    model.createOrReplaceTempView(name)
    return model


def build_economic_models(lake: Lake, economic: DataFrame) -> dict[str, DataFrame]:
    """Register the staged vintages as a view and overwrite the fact table."""
    staged = register_view(stage_economic(economic), STAGED_ECONOMIC)
    fact = lake.store(f"marts.{ECONOMIC_FACT}", economic_fact(staged))
    return {STAGED_ECONOMIC: staged, ECONOMIC_FACT: fact}


def run_data_tests(lake: Lake, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the data tests for the given models and store the results and failing values."""
    tests = [test for test in DATA_TESTS if test.model in models]
    failures = lake.store(TEST_FAILURES_TABLE, failing_values(models, tests))
    return lake.store(TEST_RESULTS_TABLE, summarize_tests(failures, tests))


def _has_value() -> Column:
    return F.isnotnull("value") & ~F.isnan("value")
