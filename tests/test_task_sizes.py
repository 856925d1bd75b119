"""Tests that the rows sorted per task stay roughly within a fixed limit at any table size.

All quotes are synthetic test data.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tenorlake.lake.layout import Layout
from tenorlake.operators import sizing
from tenorlake.operators.latest import latest_values_partitioned, latest_values
from tenorlake.plans.registry import equivalent_sql, jobs
from tests.support import (
    DataFolder,
    assert_same_rows,
    session_settings,
    stage_totals,
    to_sorted_tuples,
    weekdays,
    write_tables,
)

ROWS_PER_TASK = 600
# Allow headroom because hash partitioning does not distribute series perfectly evenly.
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK


@pytest.fixture(scope="module")
def markets(tmp_path_factory):
    """Generate 50 weekdays of data for 40 markets, with one late yield correction in the first."""
    tables = {}

    def add_row(table_name, **row):
        tables.setdefault(table_name, []).append(row)

    for market_idx in range(40):
        market_id = f"M{market_idx}"
        contract = {"contract_code": market_id, "contract_month": "M24"}
        add_row(
            "treasury_auctions",
            cusip=market_id,
            conversion_factors=[{**contract, "factor": 0.9}],
        )
        catalog_fields = {
            "feed": "MARKET",
            "asset_class": "RATE",
            "benchmark_id": "M0",
            "active": True,
        }
        add_row(
            "series_catalog", line_no=market_idx, series_id=market_id, **catalog_fields
        )
        for day_idx, day in enumerate(weekdays(date(2024, 1, 1), 50)):
            level = 1 + (day_idx * day_idx + market_idx * day_idx) % 17 / 8
            for tenor, rate in (("2Y", level / 100), ("10Y", level / 80)):
                add_row(
                    "treasury_yields",
                    curve_type=market_id,
                    tenor=tenor,
                    date=day,
                    **{"yield": rate},
                )
            swap = {
                "curve_type": "OIS",
                "tenor": "2Y",
                "quote_type": "MID",
                "rate": level / 50,
            }
            add_row("swap_rates", govt_curve=market_id, date=day, **swap)
            add_row(
                "treasury_prices", cusip=market_id, date=day, price_clean=99 + level
            )
            add_row(
                "treasury_futures",
                date=day,
                settlement=110 - level,
                open_interest=5,
                **contract,
            )
            add_row("market_data", series_id=market_id, date=day, value=level)
    corrected_row = {
        **tables["treasury_yields"][0],
        "yield": 0.05,
        "_loaded_at": datetime(2024, 11, 1),
    }
    add_row("treasury_yields", **corrected_row)
    data_dir = tmp_path_factory.mktemp("markets")
    write_tables(data_dir, tables)
    return DataFolder(data_dir)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the rows-per-task limit and make the session default to one shuffle partition."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def get_max_task_rows(df, task_id_col):
    return (
        df.select(task_id_col.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def get_max_rows_per_writer(lake, table_name):
    writer_id_col = F.regexp_extract(F.input_file_name(), r"part-\d+-[0-9a-f-]+", 0)
    return get_max_task_rows(lake.read(table_name), writer_id_col)


def assert_matches_sql(result, markets, job_name):
    expected = markets.duck.sql(equivalent_sql()[job_name]).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", ["rolling_zscore_percentile", "yield_momentum_bands"])
def test_rolling_metrics_have_bounded_task_size(spark, markets, name):
    assert (
        get_max_task_rows(jobs()[name](spark, markets.path), F.spark_partition_id())
        <= MAX_ROWS_PER_TASK
    )


def test_deduplicates_to_latest_value_across_partitions(spark):
    input_df = spark.range(4000, numPartitions=20).selectExpr(
        "nullif(id % 5, 4) AS series",
        "id % 3 AS day",
        "nullif(id % 7, 0) AS _loaded_at",
        "if(id % 11 = 0, double('nan'), id % 13) AS value",
    )
    keys = ["series", "day"]
    latest_df = latest_values_partitioned(input_df, keys, "value", by=["series"])
    assert_same_rows(latest_df, latest_values(input_df, keys, "value"))


@pytest.mark.parametrize("busy_rows", [0, 6000])
def test_only_skewed_series_are_shuffled_twice(spark, busy_rows):
    input_df = spark.range(4000 + busy_rows, numPartitions=4).selectExpr(
        "if(id < 4000, nullif(id % 100, 99), -1) AS series",
        "id % 37 AS day",
        "nullif(id % 7, 0) AS _loaded_at",
        "if(id % 11 = 0, double('nan'), id % 13) AS value",
    )
    keys = ["series", "day"]
    latest_df = latest_values_partitioned(input_df, keys, "value", by=["series"])
    with stage_totals(spark) as metrics:
        result = latest_df.toArrow()
    assert metrics["rows_shuffled"] <= 4000 + busy_rows
    assert_same_rows(result, latest_values(input_df, keys, "value"))
    with stage_totals(spark) as metrics:
        latest_values_partitioned(
            input_df.filter("series = -1"), keys, "value", by=["series"]
        ).toArrow()
    assert metrics["most_rows_fetched"] <= MAX_ROWS_PER_TASK


def test_bulk_append_distributes_identical_rows_across_tasks(spark, lake):
    input_df = spark.range(6000, numPartitions=10).select(F.lit("A").alias("key"))
    table = lake.ensure(
        "raw.copies", input_df.schema, Layout(cluster_by=["key"], sort_by=["key"])
    )
    assert table.append(input_df, bulk=True).count() == 6000
    assert get_max_rows_per_writer(lake, "raw.copies") <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    ["spread_swap", "spread_series_pair", "spread_futures_basis", "futures_front_roll"],
)
def test_spread_leg_joins_have_bounded_task_size(spark, markets, name):
    assert (
        get_max_task_rows(jobs()[name](spark, markets.path), F.spark_partition_id())
        <= MAX_ROWS_PER_TASK
    )
