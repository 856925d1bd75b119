"""Tests for batch ingestion rules, load modes and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tenorlake.ingest import feeds, models
from tenorlake.ingest.catalog import get_series_labels
from tenorlake.ingest.landed import DateRange, parse_landed
from tenorlake.ingest.loader import REPORT_TABLE, CorruptSeriesError, ingest
from tenorlake.lake import declared
from tenorlake.lake.spec import TableSpec
from tenorlake.plans import loads
from tenorlake.plans.defaults import FEED_TABLES, LOAD_RANGE, RUN_AT, open_seeded_lake
from tenorlake.sources.inputs import read_input
from tests.support import assert_same_rows, day, make_input_df, to_sorted_tuples


def make_series_feed_df(spark, *rows):
    return make_input_df(spark, "series_feed", "series_id date value", rows)


def make_series_catalog_df(spark, feed, *series_ids, **labels):
    rows = list(enumerate(series_ids))
    return make_input_df(
        spark,
        "series_catalog",
        "line_no series_id",
        rows,
        feed=feed,
        active=True,
        **labels,
    )


@pytest.mark.parametrize("mode", ["update", "overwrite", "merge"])
def test_ingest_is_idempotent(spark, awkward, lake, mode):
    open_seeded_lake(spark, awkward.path, lake.root, FEED_TABLES)
    inputs = [
        read_input(spark, awkward.path, name)
        for name in ("series_feed", "series_catalog")
    ]

    def run_ingest():
        ingest(lake, *inputs, days=LOAD_RANGE, mode=mode, run_at=RUN_AT)
        return [lake.read(feed.table.full_name).toArrow() for feed in feeds.FEEDS]

    for first, second in zip(run_ingest(), run_ingest(), strict=True):
        assert_same_rows(second, first)


def test_null_yield_advances_watermark(spark, lake):
    catalog_df = make_series_catalog_df(spark, "CURVE", "Y", curve_type="C", tenor="2Y")
    ingest(
        lake,
        make_series_feed_df(spark, ("Y", "2024-01-05", ".")),
        catalog_df,
        feeds="curve",
    )
    late_df = make_series_feed_df(
        spark, ("Y", "2024-01-05", "4.0"), ("Y", "2024-01-08", "4.25")
    )
    ingest(lake, late_df, catalog_df, feeds="curve")
    assert to_sorted_tuples(lake.read("raw.us_treasury_yields"), "date", "yield") == [
        (day(5), None),
        (day(8), 0.0425),
    ]


def test_corrupt_series_aborts_load_only_with_stop_on_error(spark, lake):
    feed_df = make_series_feed_df(
        spark,
        ("GOOD", "2024-01-05", "1"),
        ("BAD", "2024-01-05", "1"),
        ("BAD", "2024-02-30", "1"),
    )
    catalog_df = make_series_catalog_df(spark, "MARKET", "GOOD", "BAD")
    with pytest.raises(CorruptSeriesError, match="BAD"):
        ingest(lake, feed_df, catalog_df, feeds="market", stop_on_error=True)
    assert lake.read("raw.us_market_data").isEmpty()

    ingest(lake, feed_df, catalog_df, feeds="market")
    assert to_sorted_tuples(lake.read("raw.us_market_data"), "series_id") == [("GOOD",)]
    assert to_sorted_tuples(lake.read(REPORT_TABLE), "series_id", "outcome") == [
        ("BAD", "ERROR"),
        ("GOOD", "INSERTED"),
    ]


def test_overlapping_date_range_loads_match_single_load(spark, lake):
    feed_df = make_series_feed_df(
        spark, *[("S", day(n).isoformat(), str(n)) for n in range(1, 9)]
    )
    for days in (DateRange(end=day(4)), DateRange(day(3), day(8))):
        ingest(
            lake,
            feed_df,
            make_series_catalog_df(spark, "MARKET", "S"),
            feeds="market",
            days=days,
        )
    assert to_sorted_tuples(lake.read("raw.us_market_data"), "date", "value") == [
        (day(n), n) for n in range(1, 9)
    ]


def test_range_overwrite_preserves_later_releases(spark, lake):
    def load_releases(mode, end, *releases):
        labels = {"series_id": "E", "date": "2024-01-01"}
        feed_df = make_input_df(
            spark, "series_feed", "realtime_start value", releases, **labels
        )
        catalog_df = make_series_catalog_df(spark, "ECONOMIC", "E")
        ingest(
            lake,
            feed_df,
            catalog_df,
            feeds="economic",
            mode=mode,
            days=DateRange(end=end),
        )

    load_releases("full", day(31), ("2024-01-05", "1"), ("2024-01-25", "2"))
    load_releases("overwrite", day(10), ("2024-01-05", "1.5"), ("2024-01-25", "2.5"))
    stored_df = lake.read("raw.us_economic_indicators")
    assert to_sorted_tuples(stored_df, "realtime_start", "value") == [
        (day(5), 1.5),
        (day(25), 2.0),
    ]


def test_ingest_supports_custom_feeds(spark, lake):
    schema = "series_id string, date date, cents double, _loaded_at timestamp_ntz"
    spec = TableSpec("raw", "fees", "Fees in cents", schema, time_column="date")
    fees = feeds.Feed(
        "FEES", spec, (), lambda df: df.withColumn("cents", 100 * F.col("value"))
    )
    feed_df = make_series_feed_df(spark, ("F", "2024-01-05", "0.5"))
    run_at = datetime(2024, 3, 10, 2, 30)
    ingest(
        lake,
        feed_df,
        make_series_catalog_df(spark, "FEES", "F"),
        feeds=[fees],
        run_at=run_at,
    )
    assert to_sorted_tuples(lake.read("raw.fees")) == [("F", day(5), 50.0, run_at)]


def test_select_feeds_accepts_feed_or_table_names():
    assert feeds.select_feeds(" Economic , US_MARKET_DATA") == [
        feeds.MARKET,
        feeds.ECONOMIC,
    ]
    assert feeds.select_feeds("curve,ALL") == list(feeds.FEEDS)
    for selection in ("market,bonds", " "):
        with pytest.raises(ValueError, match="Unknown feeds"):
            feeds.select_feeds(selection)


def test_missing_realtime_columns_default_to_observation_date(spark):
    feed_df = make_series_feed_df(spark, ("E", "2020-01-01", "1")).drop(
        "realtime_start", "realtime_end"
    )
    assert to_sorted_tuples(
        parse_landed(feed_df), "realtime_start", "realtime_end"
    ) == [(date(2020, 1, 1),) * 2]


def test_catalog_without_active_column_defaults_to_active(spark):
    rows = [(2, "S", "NEW"), (1, "S", "OLD")]
    catalog_df = make_input_df(
        spark, "series_catalog", "line_no series_id source", rows, feed="MARKET"
    )
    assert to_sorted_tuples(
        get_series_labels(catalog_df.drop("active"), "MARKET", ["source"])
    ) == [("S", "NEW")]
    assert to_sorted_tuples(get_series_labels(catalog_df, "MARKET", ["source"])) == []


def test_refresh_is_idempotent_and_stores_test_results(spark, awkward, lake):
    first = loads.lake_refresh_restart(
        spark, awkward.path, lake_dir=lake.root
    ).toArrow()
    assert_same_rows(
        loads.lake_refresh_restart(spark, awkward.path, lake_dir=lake.root), first
    )
    assert lake.read(models.TEST_RESULTS_TABLE).count() == 12
    assert spark.sql(f"SELECT * FROM {models.STAGED_ECONOMIC}").count() > 0


def test_vendor_rows_are_either_accepted_or_quarantined(spark, awkward, lake):
    accepted_df = loads.conform_swaption_load(spark, awkward.path, lake_dir=lake.root)
    rejected_df = lake.read("ops.swaption_vols_rejected")
    source_df = read_input(spark, awkward.path, "swaption_vols")
    assert accepted_df.count() + rejected_df.count() == source_df.count()
    assert to_sorted_tuples(
        lake.read("ops.swaption_vols_columns"), "column_name", "finding"
    ) == [("delta", "ABSENT"), ("desk_note", "UNDECLARED")]


@pytest.mark.parametrize("compacts", [False, True])
def test_series_without_tenor_resumes_from_its_own_watermark(spark, lake, compacts):
    table = lake.declared(declared.TREASURY_YIELDS)
    table.append(
        make_input_df(spark, "treasury_yields", "series_id date", [("Y", day(20))])
    )
    appended = []
    for batch_days in ([5], [5, 8]):
        if compacts:
            table.compact()
        feed_df = make_series_feed_df(
            spark, *[("Y", str(day(n)), "4") for n in batch_days]
        )
        result = ingest(
            lake,
            feed_df,
            make_series_catalog_df(spark, "CURVE", "Y", curve_type="C"),
            feeds="curve",
        )
        appended += to_sorted_tuples(result.written["CURVE"], "date")
    assert appended == [(day(5),), (day(8),)]


def test_incremental_load_scans_table_only_after_external_write(
    spark, lake, monkeypatch
):
    def run_update(*days):
        feed_df = make_series_feed_df(spark, *[("S", str(day(n)), "1") for n in days])
        result = ingest(
            lake, feed_df, make_series_catalog_df(spark, "MARKET", "S"), feeds="market"
        )
        return [
            obs_date.day
            for (obs_date,) in to_sorted_tuples(result.written["MARKET"], "date")
        ]

    assert run_update(2) == [2]
    with monkeypatch.context() as patch:
        patch.delattr("tenorlake.lake.table.Table.read")
        assert run_update(1, 2, 3) == [3]
    external_df = make_input_df(spark, "market_data", "series_id date", [("S", day(9))])
    lake.declared(declared.MARKET_DATA).append(external_df)
    assert run_update(4, 10) == [10]
