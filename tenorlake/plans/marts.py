"""Build the staging views and fact tables, and test them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorlake.ingest import models
from tenorlake.lake.store import Lake
from tenorlake.operators.checks import failing_values
from tenorlake.sources.inputs import read_input


def build_market_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a cleaned staging view of the government yields in the scalar market series."""
    staged_df = models.stage_market(read_input(spark, data_dir, "market_data"))
    return models.register_view(staged_df, models.STAGED_MARKET)


def build_economic_fact(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Stage the economic vintages, flag the current ones, write the fact table and test it."""
    lake = Lake(spark, lake_dir)
    built_models = models.build_economic_models(
        lake, read_input(spark, data_dir, "economic_indicators")
    )
    fact_df = built_models[models.ECONOMIC_FACT]
    models.run_data_tests(lake, {models.ECONOMIC_FACT: fact_df})
    return fact_df


def build_market_fact(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write scalar series and curve points to a single long-format fact table."""
    fact_df = models.market_fact(
        read_input(spark, data_dir, "market_data"),
        read_input(spark, data_dir, "treasury_yields"),
    )
    return Lake(spark, lake_dir).store(f"marts.{models.MARKET_FACT}", fact_df)


def model_data_tests(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run the twelve data tests on the staging and fact models, and report each result."""
    return models.run_data_tests(
        Lake(spark, lake_dir), _build_models_under_test(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value that fails an accepted-values test, with its row count."""
    tests = [test for test in models.DATA_TESTS if test.accepted]
    return failing_values(_build_models_under_test(spark, data_dir), tests).drop(
        "test_name"
    )


def _build_models_under_test(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    staged_df = models.stage_economic(
        read_input(spark, data_dir, "economic_indicators")
    )
    return {
        models.STAGED_MARKET: models.stage_market(
            read_input(spark, data_dir, "market_data")
        ),
        models.STAGED_ECONOMIC: staged_df,
        models.ECONOMIC_FACT: models.economic_fact(staged_df),
    }
