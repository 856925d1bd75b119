"""Tests for generic operators and column functions, using small inputs and pandas references."""

import math
from datetime import date, datetime, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorlake.functions import parsing, rates
from tenorlake.functions.periods import FREQUENCIES
from tenorlake.operators import profile
from tenorlake.operators.calendar import BusinessCalendar
from tenorlake.operators.conform import conform_to_schema, union_by_name
from tenorlake.operators.filters import DayRange, OneOf, apply_filters
from tenorlake.operators.ranking import with_positions
from tenorlake.operators.regression import fitted_value, least_squares
from tenorlake.operators.resample import METHODS, resample
from tenorlake.plans import exploration
from tenorlake.session import create_small_df
from tests.support import assert_same_rows, day, session_settings, to_sorted_tuples

PANDAS_RULES = dict(zip(FREQUENCIES, ("h", "D", "W", "ME", "QE", "YE"), strict=True))
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parsing.decimal_number,
            {" +4.5 ": 4.5, "-.5": -0.5, "5.": 5.0, "1E-2": 0.01},
            [
                ".",
                "",
                "NaN",
                "Infinity",
                "30D",
                "2.5f",
                "1,234.5",
                "1e999",
                "4.5\n",
                "\t4",
                "٤",
            ],
        ),
        (
            parsing.real_day,
            {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max},
            [
                "2023-02-29",
                "2024-1-5",
                "2024",
                " 2024-01-05",
                "2024-01-05T00:00:00",
                "0000-01-01",
            ],
        ),
        (
            parsing.real_time,
            {
                "2024-01-05": datetime(2024, 1, 5),
                "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2024-01-05 24:00:00",
                "2024-01-05 10:00",
                "20240105",
                "2024-01-05 10:00:00Z",
            ],
        ),
        (parsing.whole_number, {"-7": -7, "+007": 7}, ["1.0", " 1", "2147483648"]),
        (parsing.truth_value, {"TRUE": True, "false": False}, ["yes", "1", " true"]),
        (
            rates.tenor_years,
            {"6M": 0.5, "120M": 10, "30Y": 30},
            ["10y", " 5Y", "0M", "1.5Y", "Y"],
        ),
    ],
)
def test_parsers_accept_only_well_formed_text(spark, parse, accepted, refused):
    df = create_small_df(
        spark, [(text,) for text in (*accepted, *refused)], "text string"
    )
    assert dict(
        to_sorted_tuples(df, "text", parse("text"))
    ) == accepted | dict.fromkeys(refused)


def test_normal_cdf_matches_reference(spark):
    df = spark.range(-60, 61).select((F.col("id") / 10).alias("x"))
    for x, probability in to_sorted_tuples(df, "x", rates.normal_cdf(F.col("x"))):
        assert probability == pytest.approx(NormalDist().cdf(x), abs=1e-7)


@pytest.fixture
def readings():
    rng = np.random.default_rng(2)
    hours = np.concatenate([rng.integers(0, 900, 150), rng.integers(4000, 4100, 150)])
    return pd.DataFrame(
        {
            "time": [
                datetime(1969, 12, 10, 0, 30) + timedelta(hours=int(h)) for h in hours
            ],
            "key": rng.choice(["a", "b", None], 300),
            "x": rng.choice([1.0, 2.0, 2.5, 7.0, math.nan], 300),
            "y": rng.normal(size=300),
        }
    )


@pytest.mark.parametrize("dense", [True, False])
@pytest.mark.parametrize("median_rows_per_task", [1000, 20])
def test_resampling_matches_pandas(spark, readings, dense, median_rows_per_task):
    keys, expected = [] if dense else ["key"], []
    for frequency, rule in PANDAS_RULES.items():
        groups = readings.groupby([pd.Grouper(key="time", freq=rule), *keys])
        agg_pdf = groups[["x", "y"]].agg(list(METHODS))
        agg_pdf.columns = agg_pdf.columns.map("_".join)
        flat_pdf = agg_pdf.reset_index(names=["bucket", *keys]).astype(object)
        for row in flat_pdf.where(flat_pdf.notna(), None).to_dict("records"):
            expected.append(
                {**row, "frequency": frequency, "bucket": row["bucket"].to_pydatetime()}
            )

    df = create_small_df(
        spark,
        readings.itertuples(index=False),
        "time timestamp_ntz, key string, x double, y double",
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        options = {
            "keys": keys,
            "dense": dense,
            "median_rows_per_task": median_rows_per_task,
        }
        assert_same_rows(
            resample(df, "time", ["x", "y"], FREQUENCIES, **options), expected
        )


def test_positions_are_exact_when_group_spans_partitions(spark):
    df = spark.range(3000).select(
        F.least(F.col("id") % 10, F.lit(3)).alias("group"), "id"
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        ranked_pdf = with_positions(df, ["group"], ["id"]).toPandas().sort_values("id")
    assert (ranked_pdf.position == ranked_pdf.groupby("group").cumcount()).all()
    assert (
        ranked_pdf.group_size == ranked_pdf.groupby("group").id.transform("size")
    ).all()


def test_regression_fits_collinear_features(spark):
    rows = [("g", n / 7, 2 * n / 7, 0.3, 1 + 3 * n / 7) for n in range(9)]
    df = create_small_df(
        spark, rows, "key string, a double, twice double, fixed double, y double"
    )
    features = ["a", "twice", "fixed"]
    fitted_df = df.join(least_squares(df, ["key"], features, "y"), "key")
    assert np.allclose(
        *zip(*to_sorted_tuples(fitted_df, "y", fitted_value(features)), strict=True),
        atol=1e-12
    )


def test_pick_lists_exclude_columns_with_over_twenty_distinct_values(spark):
    df = spark.range(100).select(
        F.lit(None).cast("string").alias("none"),
        (F.col("id") % 20).cast("string").alias("twenty"),
        (F.col("id") % 21).cast("string").alias("more"),
        F.col("id").cast("string").alias("all"),
    )
    assert to_sorted_tuples(profile.pick_lists(df)) == sorted(
        ("twenty", str(n), 5) for n in range(20)
    )
    assert profile.pick_lists(spark.range(3)).isEmpty()


def test_approximate_distinct_counts_are_within_tolerance(spark, data):
    rows = data.rows(
        "SELECT table_name, column_name, count(text), count(DISTINCT text) FROM cells GROUP BY ALL"
    )
    exact_counts = {
        (table, column): counts for table, column, *counts in map(dict.values, rows)
    }
    estimates = exploration.approx_column_cardinality(spark, data.path).collect()
    assert len(estimates) == 38
    for table, column, value_count, estimate in estimates:
        non_null_count, distinct_count = exact_counts[table, column]
        assert value_count == non_null_count and (estimate == 0) == (
            non_null_count == 0
        )
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approximate_quantiles_are_within_rank_error(spark, data):
    groups = data.rows("""
        SELECT asset_class, make_date(year(date), 12, 31), list(value) FROM market_data
        WHERE asset_class IS NOT NULL AND date IS NOT NULL AND isfinite(value) GROUP BY ALL
    """)
    values_by_group = {
        (label, year_end): np.array(values)
        for label, year_end, values in map(dict.values, groups)
    }
    for row in exploration.approx_resample_quantiles(spark, data.path).collect():
        values = values_by_group.pop((row.asset_class, row.year_end))
        assert row.value_count == len(values)
        for probability, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (values < estimate).mean() <= probability + 0.01
            assert (values <= estimate).mean() >= probability - 0.01
    assert not values_by_group


def test_day_range_includes_entire_end_date_by_default(spark):
    rows = [
        (datetime(2024, 1, 31),),
        (datetime(2024, 1, 31, 23, 59),),
        (datetime(2024, 2, 1),),
    ]
    df = create_small_df(spark, rows, "time timestamp_ntz")
    assert apply_filters(df, [DayRange("time", day(1), day(31))]).count() == 2
    until_midnight = DayRange("time", day(1), day(31), whole_last_day=False)
    assert apply_filters(df, [until_midnight]).count() == 1
    assert apply_filters(df, [OneOf("time", [])]).count() == 0


def test_conform_rejects_rows_with_failed_casts(spark):
    rows = [("x", "1.5", "2024-01-02"), ("x", None, None), ("x", "30D", "soon")]
    vendor_df = create_small_df(spark, rows, "note string, value string, date string")
    result = conform_to_schema(
        vendor_df, StructType.fromDDL("date date, value double, size int")
    )
    assert to_sorted_tuples(result.accepted) == [
        (None, None, None),
        (day(2), 1.5, None),
    ]
    assert to_sorted_tuples(result.rejected) == [("30D", "soon", ["date", "value"])]
    assert (result.undeclared, result.absent) == (["note"], ["size"])


def test_union_by_name_fills_missing_columns_with_null(spark):
    full_df = create_small_df(spark, [(1, 2)], "a int, b int")
    partial_df = create_small_df(spark, [(2,)], "b int")
    assert to_sorted_tuples(union_by_name([full_df, partial_df, full_df])) == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]


def test_calendar_rejects_range_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="calendar holds"):
        BusinessCalendar(spark, first=date(1000, 1, 1), last=date(3000, 1, 1))
