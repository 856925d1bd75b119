"""Tests for lake analytics and the derived tables they maintain."""

from datetime import date

import pytest

from tenorlake.analytics import derived
from tenorlake.lake import declared, dictionary, setup
from tenorlake.operators.profile import count_and_date_range
from tenorlake.plans import signals
from tests.support import (
    assert_same_rows,
    make_input_df,
    stage_totals,
    to_sorted_tuples,
    weekdays,
)


def test_tenor_and_cross_market_spreads_share_table_without_overwriting(
    spark, awkward, lake
):
    tenor_spreads = signals.build_calculated_spreads(
        spark, awkward.path, lake_dir=lake.root
    )
    for _ in range(2):
        cross_market_spreads = signals.build_cross_market_spreads(
            spark, awkward.path, lake_dir=lake.root
        )
    assert_same_rows(
        derived.TENOR_SPREADS.read(lake).select(*tenor_spreads.columns), tenor_spreads
    )
    assert to_sorted_tuples(setup.status(lake), "table_name", "row_count") == [
        ("calculated_spreads", tenor_spreads.count() + cross_market_spreads.count())
    ]


def test_refresh_scans_source_once_without_reading_derived_rows(spark, lake):
    # Synthetic prices.
    days = weekdays(date(2024, 1, 1), 250)
    quotes = [
        (f"B{bond}", day, 99.0 + day.day % 7) for bond in range(20) for day in days
    ]
    prices = make_input_df(spark, "treasury_prices", "cusip date price_clean", quotes)
    lake.declared(declared.TREASURY_PRICES).append(prices)
    with stage_totals(spark) as totals:
        derived.refresh_derived(lake)
    assert len(quotes) <= totals["rows_read"] < 1.1 * len(quotes)
    table_stats = lake.read(dictionary.TABLE_DICTIONARY)
    assert to_sorted_tuples(
        table_stats, "table_name", "row_count", "first_date", "last_date"
    ) == [
        ("calculated_spreads", 0, None, None),
        ("cftc_positioning", 0, None, None),
        ("realized_volatility", 20 * (230 + 190), days[20], days[-1]),
    ]


def test_footer_stats_match_scan_for_empty_null_date_duplicate_and_upserted_rows(
    spark, lake
):
    table = lake.declared(declared.DERIVED_SPREADS)

    def make_df(*rows):
        return spark.createDataFrame(
            list(rows), "spread_type string, entity string, date date"
        )

    def assert_stats_match_scan():
        assert table.count() == table.read().count()
        assert to_sorted_tuples(table.extent("date")) == to_sorted_tuples(
            table.read().agg(*count_and_date_range("date"))
        )

    table.append(make_df())
    assert_stats_match_scan()
    table.append(make_df((None, None, None), ("TED", "A", None)))
    assert_stats_match_scan()
    table.append(
        make_df(*[("TED", "A", date(2020, 5, 1)), ("", "B", date(2023, 5, 1))] * 2)
    )
    assert_stats_match_scan()
    table.merge(make_df(("TED", "A", date(2021, 5, 1))), on=["entity"], bulk=True)
    assert_stats_match_scan()
