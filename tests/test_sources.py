"""Tests for landing files, CSV exports and series providers."""

import csv
from datetime import datetime, timedelta

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tenorlake.ingest.fetching import fetch_and_ingest
from tenorlake.lake import declared
from tenorlake.operators.filters import NumberRange
from tenorlake.plans import loads
from tenorlake.session import create_small_df
from tenorlake.sources.csv_files import export_csv
from tenorlake.sources.inputs import read_input
from tenorlake.sources.provider import Provider, fetch_series
from tenorlake.sources.reference_files import holidays
from tenorlake.sources.replay import create_replay_provider
from tests.support import (
    assert_same_rows,
    day,
    make_input_df,
    session_settings,
    to_sorted_tuples,
)


def test_reads_feed_from_json_csv_or_parquet(spark, awkward, tmp_path):
    feed_df = read_input(spark, awkward.path, "series_feed").where(
        "value IS DISTINCT FROM ''"
    )
    feed_df.write.json(str(tmp_path / "json" / "series_feed.json"))
    export_csv(feed_df, str(tmp_path / "csv" / "series_feed.csv"), "fetched_at")
    expected_df = loads.scan_vintage_releases(spark, awkward.path).where(
        "value IS DISTINCT FROM ''"
    )
    for file_format in ("json", "csv"):
        assert_same_rows(
            loads.scan_vintage_releases(spark, str(tmp_path / file_format)), expected_df
        )


def test_read_input_accepts_lake_root(spark, lake):
    market_df = make_input_df(
        spark, "market_data", "series_id date value", [("S", day(2), 1.0)]
    )
    lake.store_declared(declared.MARKET_DATA, market_df)
    assert_same_rows(read_input(spark, lake.root, "market_data"), market_df)
    with pytest.raises(FileNotFoundError, match="swap_rates"):
        read_input(spark, lake.root, "swap_rates")


def test_reads_reference_lines_from_raw_csv_files(spark, tmp_path):
    (tmp_path / "holidays.csv").write_text(
        "date,name\n2024-01-01,Old\n2024-01-01,New\n"
    )
    lines_df = read_input(spark, str(tmp_path), "reference_lines")
    assert to_sorted_tuples(holidays(lines_df)) == [(day(1), "New")]


def test_export_writes_standard_csv_in_date_order(spark, tmp_path):
    rows = [(day(n), float(n), 'a, "b"' if n % 5 else None) for n in range(31, 0, -1)]
    market_df = make_input_df(spark, "market_data", "date value indicator", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_csv(
            market_df,
            str(tmp_path / "out"),
            "date",
            filters=[NumberRange("value", 3, 28)],
            columns=["date", "indicator"],
            hide_incomplete=True,
        )
    parsed_files = [
        list(csv.reader(f.read_text().splitlines()))
        for f in sorted(tmp_path.glob("out/*.csv"))
    ]
    assert len(parsed_files) > 1 and all(
        lines[0] == ["date", "indicator"] for lines in parsed_files
    )
    exported_rows = [line for lines in parsed_files for line in lines[1:]]
    assert exported_rows == [
        [day(n).isoformat(), 'a, "b"'] for n in range(3, 29) if n % 5
    ]


def test_replay_returns_valid_series_and_fails_missing_or_malformed_series(spark, data):
    fetched_df = loads.custom_series_source(spark, data.path)
    expected = data.rows("""
        WITH asked AS (
          SELECT series_id, count(fetched_at) = 0 OR bool_or(bad_date) AS failed
          FROM (SELECT DISTINCT series_id FROM active_series) LEFT JOIN feed USING (series_id)
          GROUP BY ALL
        )
        SELECT series_id, day AS date, value, failed FROM asked JOIN feed USING (series_id)
        WHERE NOT failed AND day BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
        UNION ALL SELECT series_id, NULL, NULL, failed FROM asked WHERE failed
    """)
    assert_same_rows(fetched_df.drop("error"), expected)
    assert fetched_df.where("failed <> coalesce(length(error) > 0, false)").isEmpty()


def flaky_provider():
    def connect():
        def fetch(series_id, start, end):
            if series_id == "FLAKY" and end.day > 4:
                raise TimeoutError("no answer")
            dates = [start + timedelta(n) for n in range((end - start).days + 1)]
            return pd.DataFrame({"date": dates, "value": [1.5] * len(dates)})

        return fetch

    return connect


def test_fetch_combines_pages_and_fails_series_on_any_page_error(spark):
    series_df = create_small_df(
        spark,
        [("WHOLE", None), ("PAGED", 2), ("FLAKY", 2)],
        "series_id string, page_days int",
    )
    fetched_df = fetch_series(
        series_df, Provider(flaky_provider(), connections=2), day(1), day(5)
    )
    success_rows = [
        (series_id, str(day(n)), "1.5", None)
        for series_id in ("PAGED", "WHOLE")
        for n in range(1, 6)
    ]
    error_row = ("FLAKY", None, None, "TimeoutError: no answer")
    assert to_sorted_tuples(fetched_df, "series_id", "date", "value", "error") == [
        error_row,
        *success_rows,
    ]


def test_fetch_raises_when_stop_on_error_is_set(spark):
    series_df = create_small_df(spark, [("FLAKY",)], "series_id string")
    with pytest.raises((PythonException, Py4JJavaError), match="no answer"):
        fetch_series(
            series_df, Provider(flaky_provider()), day(1), day(5), stop_on_error=True
        )


def test_fetch_connects_once_per_non_empty_partition(spark, tmp_path):
    log_path = tmp_path / "connections"
    base_connect = flaky_provider()

    def connect():
        with log_path.open("a") as log_file:
            log_file.write("connected\n")
        return base_connect()

    for series_ids, num_tasks in ((["A"], 8), (["A", "B", "C"], 1)):
        series_df = create_small_df(
            spark, [(series_id,) for series_id in series_ids], "series_id string"
        )
        fetch_series(series_df, Provider(connect, num_tasks), day(1), day(2)).collect()
    assert log_path.read_text().count("connected") == 2


def test_replay_is_unaffected_by_page_size_or_unrelated_oversized_id(spark, awkward):
    feed_df = read_input(spark, awkward.path, "series_feed")
    oversized_id_df = make_input_df(
        spark, "series_feed", "series_id date", [("X" * 5000, "2024-10-01")]
    )
    series_df = feed_df.select("series_id").distinct()
    date_range = loads.RECENT_RANGE
    baseline_df, paged_df = (
        fetch_series(series_df, provider, date_range.start, date_range.end).drop(
            "fetched_at"
        )
        for provider in (
            create_replay_provider(feed_df),
            create_replay_provider(feed_df.union(oversized_id_df), rows_per_page=20),
        )
    )
    assert baseline_df.where("error IS NULL").count() > 1000
    assert_same_rows(paged_df, baseline_df)


def test_fetch_and_ingest_loads_each_vintage_exactly_once(spark, lake):
    def fetch(series_id, start, end, releases=False):
        if series_id == "DOWN":
            raise ConnectionError("no route")
        response = pd.DataFrame(
            {"date": pd.to_datetime(["2024-01-01"] * 2), "value": [1.0, 1.25]}
        )
        if not releases:
            return response.tail(1)
        response["realtime_start"] = pd.to_datetime(["2024-01-10", "2024-01-20"])
        return response[response.realtime_start.dt.date <= end]

    catalog_rows = [(1, "E", "ECONOMIC"), (2, "E", "MARKET"), (3, "DOWN", "ECONOMIC")]
    catalog_df = make_input_df(
        spark, "series_catalog", "line_no series_id feed", catalog_rows, active=True
    )
    outcomes = []
    for run_day in (15, 25, 25):
        ingest_options = {
            "feeds": "market, economic",
            "run_at": datetime(2024, 1, run_day),
        }
        report_df = fetch_and_ingest(
            lake, Provider(lambda: fetch), catalog_df, **ingest_options
        ).report
        outcomes.append(
            [
                outcome
                for *_, outcome in to_sorted_tuples(
                    report_df, "feed", "series_id", "outcome"
                )
            ]
        )
    assert outcomes == [
        ["ERROR", "INSERTED", "INSERTED"],
        ["ERROR", "INSERTED", "NOTHING_NEW"],
        ["ERROR", "NOTHING_NEW", "NOTHING_NEW"],
    ]
    vintages_df = lake.read(declared.ECONOMIC_INDICATORS.full_name)
    assert to_sorted_tuples(vintages_df, "realtime_start", "value") == [
        (day(10), 1.0),
        (day(20), 1.25),
    ]
    assert to_sorted_tuples(
        lake.read(declared.MARKET_DATA.full_name), "date", "value"
    ) == [(day(1), 1.25)]
