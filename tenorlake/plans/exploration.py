"""Backend jobs for a table viewer: profile, filter, resample, reshape and export."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.functions.periods import FREQUENCIES
from tenorlake.operators import profile
from tenorlake.operators.conform import union_labelled
from tenorlake.operators.filters import (
    DayRange,
    Filter,
    NumberRange,
    OneOf,
    default_filters,
    filter_counts,
)
from tenorlake.operators.ranking import rows_at_positions
from tenorlake.operators.resample import approximate_quantiles, resample
from tenorlake.operators.reshape import (
    column_value_pairs,
    unpivot_measures,
    with_time_axis,
)
from tenorlake.plans.defaults import FEED_TABLES
from tenorlake.session import concurrently, new_scratch_path
from tenorlake.sources.csv_files import export_csv
from tenorlake.sources.inputs import INPUTS, read_input

RECENT_RATES_AND_FX = (
    OneOf("asset_class", ("RATE", "TREASURY", "SPREAD", "FX")),
    NumberRange("value", 0.5, 5),
    DayRange("date", date(2022, 1, 1), date(2024, 12, 31)),
    DayRange("_loaded_at", date(2022, 1, 1), date(2024, 12, 30)),
)


def profile_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (*FEED_TABLES, "treasury_futures"),
) -> DataFrame:
    """Return the min and max of every numeric and temporal column, for use as filter bounds."""
    return _for_each_table(spark, data_dir, tables, profile.column_ranges)


def profile_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (*FEED_TABLES, "swaption_vols"),
) -> DataFrame:
    """Return the distinct values of every low-cardinality string column, for use in pick lists."""
    return _for_each_table(spark, data_dir, tables, profile.pick_lists)


def detect_column_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (
        "series_feed",
        "market_data",
        "treasury_futures",
        "swaption_vols",
    ),
) -> DataFrame:
    """Infer from the data which columns can serve as a time axis, measure or grouping key."""
    return _for_each_table(spark, data_dir, tables, profile.column_roles)


def approx_column_cardinality(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (*FEED_TABLES, "treasury_prices"),
) -> DataFrame:
    """Estimate the cardinality of every column, to help choose filters and partition columns."""
    return _for_each_table(spark, data_dir, tables, profile.distinct_estimates)


def viewer_default_filter_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = FEED_TABLES
) -> DataFrame:
    """Count each table's rows in total, with its default filters, and without incomplete rows."""
    return _for_each_table(
        spark, data_dir, tables, lambda df: filter_counts(df, default_filters(df))
    )


def viewer_filter_export(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "market_data",
    filters: Sequence[Filter] = RECENT_RATES_AND_FX,
    columns: Sequence[str] | None = None,
    hide_incomplete: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Filter a table, export it as CSV in date order and return the rows read back from it."""
    return export_csv(
        read_input(spark, data_dir, table),
        folder or new_scratch_path(spark, "export"),
        INPUTS[table].time_column,
        filters=filters,
        columns=columns,
        hide_incomplete=hide_incomplete,
    )


def resample_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bond prices by load time: seven statistics at six frequencies, without gaps."""
    prices_df = read_input(spark, data_dir, "treasury_prices")
    values_df = prices_df.withColumnRenamed("price_clean", "value")
    return resample(values_df, "_loaded_at", ["value"], FREQUENCIES, dense=True)


def resample_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven statistics per market series and provider by week, month, quarter and year."""
    market_df = read_input(spark, data_dir, "market_data")
    frequencies = ("WEEK", "MONTH", "QUARTER", "YEAR")
    return resample(
        market_df, "date", ["value"], frequencies, keys=["series_id", "source"]
    )


def approx_resample_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate yearly median and tail quantiles of each asset class."""
    market_df = read_input(spark, data_dir, "market_data")
    quantiles_df = approximate_quantiles(
        market_df, "date", "value", "YEAR", keys=["asset_class"]
    )
    yearly_df = quantiles_df.withColumn("bucket", F.col("bucket").cast("date"))
    return yearly_df.withColumnRenamed("bucket", "year_end")


def series_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot futures sessions into one series per price column, contract and delivery month."""
    return unpivot_measures(
        read_input(spark, data_dir, "treasury_futures"),
        "date",
        keys=["contract_code", "contract_month"],
        measures=["open", "high", "low", "settlement"],
    )


def row_details_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    positions: Sequence[int] = (0, 1, 10, 100, 1000),
) -> DataFrame:
    """Return the landed rows at the given positions in each series as column-value pairs."""
    landed_df = with_time_axis(
        read_input(spark, data_dir, "series_feed"), "date", days_only=True
    )
    tiebreakers = ["fetched_at", "value", "realtime_start", "realtime_end"]
    selected_df = rows_at_positions(
        landed_df, ["series_id"], "date", tiebreakers, positions
    )
    return column_value_pairs(selected_df, ["series_id", "row_position"])


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = concurrently(
        spark, lambda name: describe(read_input(spark, data_dir, name)), tables
    )
    return union_labelled(dict(zip(tables, results, strict=True)), "table_name")
