"""Build the business calendar and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorlake.functions.values import is_finite, replace_nan_with_null
from tenorlake.lake.layout import Layout
from tenorlake.lake.store import Lake
from tenorlake.operators.calendar import BusinessCalendar
from tenorlake.operators.conform import union_labelled
from tenorlake.operators.lookup import lookup_join
from tenorlake.sources import reference_files
from tenorlake.sources.inputs import read_input


def date_dimension(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write two calendars: PLAIN (every weekday is a business day) and HOLIDAYS (holiday-aware)."""
    calendars = {
        "PLAIN": BusinessCalendar(spark).table(),
        "HOLIDAYS": _holiday_calendar(spark, data_dir).table(),
    }
    calendars_df = union_labelled(calendars, "calendar")
    return Lake(spark, lake_dir).store(
        "ref.calendars", calendars_df, Layout("calendar", sort_by=("date",))
    )


def calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar attributes and the previous and next weekday to every market row."""
    market_df = read_input(spark, data_dir, "market_data").select(
        "series_id", "date", "value"
    )
    attributes = (
        "year",
        "quarter",
        "day_of_week",
        "is_business_day",
        "is_month_end",
        "is_quarter_end",
        "prior_business_day",
        "next_business_day",
    )
    return BusinessCalendar(spark).annotate(
        replace_nan_with_null(market_df), "date", attributes
    )


def business_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing business days within each market series, to plan backfills."""
    observations_df = read_input(spark, data_dir, "market_data").filter(
        is_finite("value")
    )
    return _holiday_calendar(spark, data_dir).gaps(
        observations_df, ["series_id"], "date"
    )


def swap_settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each swap quote's settlement date from its convention's lag in business days."""
    conventions_df = reference_files.swap_conventions(
        read_input(spark, data_dir, "reference_lines")
    )
    lags_df = conventions_df.select("curve_type", "settlement_lag")
    joined_df = lookup_join(
        read_input(spark, data_dir, "swap_rates"), lags_df, ["curve_type"], "left"
    )
    quotes_df = joined_df.select(
        "govt_curve", "curve_type", "date", "tenor", "quote_type", "settlement_lag"
    )
    calendar = _holiday_calendar(spark, data_dir)
    return calendar.add_business_days(
        quotes_df, "date", "settlement_lag", "settlement_date"
    )


def _holiday_calendar(spark: SparkSession, data_dir: str) -> BusinessCalendar:
    lines_df = read_input(spark, data_dir, "reference_lines")
    return BusinessCalendar(spark, reference_files.holidays(lines_df))
