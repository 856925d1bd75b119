"""Small test cases with hand-calculated expected results. All data is synthetic."""

import math
from datetime import date, datetime
from itertools import groupby

import numpy as np
import pytest

from tenorlake.analytics import auctions, macro_factors, policy, vintages
from tenorlake.analytics.backtest import backtest_mean_reversion
from tenorlake.analytics.curves import build_daily_curves
from tenorlake.ingest.summaries import check_freshness
from tenorlake.operators.reshape import with_parsed_time
from tenorlake.plans import quality, revisions
from tenorlake.plans.registry import equivalent_sql
from tenorlake.session import create_small_df
from tenorlake.sources.reference_files import policy_meetings
from tests.support import (
    assert_same_rows,
    day,
    make_input_df,
    to_sorted_tuples,
    write_tables,
)

JAN_22 = date(2022, 1, 1)
JAN_23 = date(2023, 1, 1)


def assert_rows(df, columns, *expected):
    column_names = columns.split()
    assert_same_rows(
        df.select(*column_names),
        [dict(zip(column_names, row, strict=True)) for row in expected],
    )


def make_treasury_yields_df(spark, *rows):
    return make_input_df(
        spark, "treasury_yields", "date tenor yield", rows, curve_type="C"
    )


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory):
    """Write one series with two observations and return its data directory.

    The older observation is revised once before and once after the newer one is released.
    """
    releases = [
        (JAN_22, date(2022, 2, 10), 100.0),
        (JAN_22, date(2022, 3, 10), 80.0),
        (JAN_23, date(2023, 2, 10), 90.0),
        (JAN_23, date(2023, 2, 10), 92.0),
        (JAN_22, date(2023, 7, 1), 120.0),
        (JAN_23, date(2023, 8, 1), math.nan),
    ]
    column_names = ("observation_date", "realtime_start", "value")
    rows = [
        dict(zip(column_names, release, strict=True), series_id="E")
        for release in releases
    ]
    data_dir = tmp_path_factory.mktemp("revised")
    write_tables(data_dir, {"economic_indicators": rows})
    return str(data_dir)


def test_vintage_interval_ends_day_before_next_vintage(spark, revised):
    assert_rows(
        revisions.close_vintage_intervals(spark, revised),
        "value realtime_end vintage_no is_current",
        (100.0, date(2022, 3, 9), 1, False),
        (80.0, date(2023, 6, 30), 2, False),
        (120.0, date.max, 3, True),
        (92.0, date.max, 1, True),
    )


def test_point_in_time_views_ignore_later_releases(spark, revised):
    snapshot_df = revisions.point_in_time_snapshot(spark, revised)
    assert_rows(snapshot_df, "observation_date value", (JAN_22, 80.0), (JAN_23, 92.0))
    growth_df = revisions.realtime_growth_rates(spark, revised)
    assert_rows(
        growth_df,
        "value base_value growth_pct",
        (100.0, None, None),
        (92.0, 80.0, 15.0),
    )
    as_of_values = dict(
        to_sorted_tuples(
            revisions.asof_known_readings(spark, revised), "as_of_date", "value"
        )
    )
    month_ends = [
        date(2022, 1, 31),
        date(2022, 2, 28),
        date(2023, 1, 31),
        date(2023, 7, 31),
    ]
    assert [as_of_values[month_end] for month_end in month_ends] == [
        None,
        100.0,
        80.0,
        92.0,
    ]


def test_computes_revision_impact_and_statistics(spark, revised):
    impact_df = revisions.revision_impact(spark, revised)
    columns = "vintage_count revision_pct"
    assert_rows(impact_df, f"{columns} release_lag_days", (3, 20.0, 40), (1, 0.0, 40))
    stats_df = revisions.revision_statistics(spark, revised)
    assert_rows(
        stats_df, "row_count revised_count revised_pct avg_vintages", (5, 1, 50.0, 2.5)
    )


def test_surprise_scales_with_shock_and_index_is_robust_to_outliers(spark):
    # Three changes with mean 1 and standard deviation 1, then a shock, all released on one day.
    shocks = {"CALM": 1, "TEN": 10, "THOUSAND": 1000}
    rows = [
        (series_id, day(n), float(value))
        for series_id, shock in shocks.items()
        for n, value in enumerate([0, 0, 1, 3, 4 + shock], 1)
    ]
    columns = "series_id observation_date value"
    common_fields = {"realtime_start": day(20)}
    indicators_df = make_input_df(
        spark, "economic_indicators", columns, rows, **common_fields
    )
    latest_surprises_df = macro_factors.compute_surprises(indicators_df).filter(
        "day(observation_date) = 5"
    )
    assert dict(
        to_sorted_tuples(latest_surprises_df, "series_id", "surprise")
    ) == pytest.approx(shocks)
    assert len(to_sorted_tuples(vintages.get_first_releases(indicators_df))) == 15
    assert_rows(
        macro_factors.compute_surprise_index(indicators_df),
        "category release_count scored_count surprise_index",
        ("UNCATEGORIZED", 15, 6, 1.5 / math.sqrt(0.5)),
    )


def test_freshness_check_reports_every_stored_series(spark):
    rows = [("ONCE", date(2019, 5, 1), 1.0), ("NEW", day(30), 1.0)]
    rows += [
        ("LATER", date(2025, 1, 1), 1.0),
        ("NULLS", day(30), None),
        ("NULLS", None, 1.0),
    ]
    rows += [("STUCK", day(n), float(min(n, 20))) for n in range(1, 31)]
    market_df = make_input_df(spark, "market_data", "series_id date value", rows)
    assert to_sorted_tuples(check_freshness(market_df, day(31))) == [
        ("LATER", None, None, 0, False, False),
        ("NEW", day(30), None, 1, False, False),
        ("NULLS", None, None, 0, True, False),
        ("ONCE", date(2019, 5, 1), None, 1, True, False),
        ("STUCK", day(30), 1.0, 11, False, True),
    ]


def test_reconciliation_classifies_every_feed_date(spark, tmp_path):
    feed_values = {
        "1700-01-01": "1",
        "2024-01-02": "1",
        "2024-01-03": "7",
        "2024-01-04": "1",
    }
    feed_values |= {"2024-01-08": "1", "2099-01-01": "1"}
    tables = {
        "series_catalog": [
            {"line_no": 1, "series_id": "S", "feed": "MARKET", "active": True}
        ],
        "series_feed": [
            {"series_id": "S", "date": d, "value": v} for d, v in feed_values.items()
        ],
        "market_data": [
            {"series_id": "S", "date": day(n), "value": 1.0} for n in (2, 3, 5)
        ],
    }
    write_tables(tmp_path, tables)
    counts_df = quality.feed_reconciliation(spark, str(tmp_path))
    assert_rows(
        counts_df, "new_days late_days corrected_days matching_days", (2, 2, 1, 1)
    )


def test_auction_tail_requires_nominal_security_and_prior_curve(spark):
    auction_rows = [
        ("NOTE", day(10), 0.0403, "Note"),
        ("LINKED", day(10), 0.02, "Tips"),
        ("EARLY", day(9), 0.04, "Bond"),
        ("UNPRICED", day(10), None, "Bill"),
    ]
    columns = "cusip auction_date high_investment_rate security_type"
    common_fields = {"govt_curve": "C", "maturity_date": date(2030, 1, 1)}
    auctions_df = make_input_df(
        spark, "treasury_auctions", columns, auction_rows, **common_fields
    )
    curves_df = build_daily_curves(
        make_treasury_yields_df(spark, (day(9), "5Y", 0.04), (day(10), "5Y", 0.09))
    )
    assert_rows(
        auctions.compute_auction_tails(auctions_df, curves_df),
        "cusip security_type curve_yield tail_bp",
        ("NOTE", "NOTE", 0.04, 3.0),
        ("LINKED", "TIPS", 0.04, None),
        ("EARLY", "BOND", None, None),
        ("UNPRICED", "BILL", 0.04, None),
    )


def test_reopening_adds_supply_without_creating_new_security(spark):
    auction_rows = [(day(8), day(15), "2-Year", 30)] * 2 + [
        (day(29), date(2024, 2, 5), "23-Month", 12)
    ]
    columns = "auction_date issue_date security_term total_accepted_amt"
    common_fields = {"cusip": "N", "govt_curve": "C", "security_type": "Note"}
    auctions_df = make_input_df(
        spark,
        "treasury_auctions",
        columns,
        auction_rows,
        maturity_date=date(2026, 1, 15),
        **common_fields,
    )
    security_master_df = auctions.build_security_master(auctions_df, day(31))
    assert_rows(
        security_master_df, "original_term auction_count is_active", ("2-Year", 2, True)
    )
    supply_df = auctions.compute_monthly_supply(auctions_df)
    amount_columns = "issued_amt matured_amt outstanding_amt"
    assert_rows(supply_df, amount_columns, (30, 0, 30), (12, 0, 42), (0, 42, 0))
    yields_df = make_treasury_yields_df(
        spark, *[(day(n), "2Y", n * n / 1e4) for n in range(1, 14)]
    )
    assert_rows(
        auctions.compute_yield_concessions(auctions_df, yields_df),
        "before_bp after_bp",
        (55.0, 105.0),
    )


def test_computes_rate_decisions_and_meeting_reactions(spark):
    lines = ["header", "2024-01-03,,0.05", "2024-01-10,QT,", "2024-01-20,,0.0475"]
    common_fields = {"file_name": "policy_meetings.csv"}
    lines_df = make_input_df(
        spark, "reference_lines", "line_id line_text", enumerate(lines), **common_fields
    )
    decisions_df = policy.derive_rate_decisions(policy_meetings(lines_df))
    expected = [(None, None), ("QT", None), ("RATE_CHANGE", -25.0)]
    assert_rows(decisions_df, "decision_type rate_change", *expected)
    yields_df = make_treasury_yields_df(
        spark, (day(2), "2Y", 0.04), (day(19), "2Y", 0.05), (day(22), "2Y", 0.048)
    )
    reactions_df = policy.compute_meeting_reactions(
        policy_meetings(lines_df), yields_df
    )
    assert_rows(
        reactions_df, "meeting_date after_date reaction_bp", (day(20), day(22), -20.0)
    )


def test_backtest_handles_same_day_reversal_and_open_trade(spark):
    spreads_and_z_scores = [
        (5, 2.0),
        (10, 2.5),
        (13, None),
        (12, 3.0),
        (4, -2.1),
        (3, 0.0),
        (2, -9.0),
        (1, -1.0),
    ]
    rows = [
        ("S", day(n), float(spread), z_score)
        for n, (spread, z_score) in enumerate(spreads_and_z_scores, 1)
    ]
    spreads_df = create_small_df(
        spark, rows, "k string, date date, spread_value double, z_score_60d double"
    )
    assert to_sorted_tuples(backtest_mean_reversion(spreads_df, ["k"]).drop("k")) == [
        (day(2), -1, 10.0, day(5), 3, 6.0, -3.0),
        (day(5), 1, 4.0, day(6), 1, -1.0, -1.0),
        (day(7), 1, 2.0, None, 1, -1.0, -1.0),
    ]


def test_parses_timestamp_with_first_valid_format(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMddTHHmmss", "dd.MMM.yyyy", "yyyy-MM"]
    expected_by_input = {
        "03/04/2025": (formats[0], datetime(2025, 3, 4)),
        "13/04/2025": (formats[1], datetime(2025, 4, 13)),
        "20240310T023000": (formats[2], datetime(2024, 3, 10, 2, 30)),
        "29.Feb.2024": (formats[3], datetime(2024, 2, 29)),
        "0001-12": (formats[4], datetime(1, 12, 1)),
    }
    invalid_inputs = [
        None,
        "3/4/2025",
        " 03/04/2025",
        "03/04/2025\n",
        "30/02/2025",
        "01/01/0000",
    ]
    invalid_inputs += ["20240310T023060", "29xFebx2024", "٢٠٢٤-01"]
    input_df = create_small_df(
        spark,
        [(text,) for text in [*expected_by_input, *invalid_inputs]],
        "text string",
    )
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(with_parsed_time(input_df, "text", formats))
    } == expected_by_input
    with pytest.raises(ValueError, match="field"):
        with_parsed_time(input_df, "text", ["d/M/yyyy"])
