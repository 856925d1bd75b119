"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenorlake.ingest.loader import ingest
from tenorlake.lake import declared
from tenorlake.operators.filters import apply_filters
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.resample import resample
from tenorlake.plans import loads
from tenorlake.plans.exploration import RECENT_RATES_AND_FX
from tenorlake.plans.registry import equivalent_sql, jobs
from tenorlake.session import materialize, create_small_df
from tenorlake.sources.inputs import read_input
from tests.support import assert_same_rows, make_input_df, session_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("build_market_staging", 0),
        ("scan_vintage_releases", 0),
        ("series_long_form", 0),
        ("calendar_join", 0),
        ("point_in_time_snapshot", 1),
        ("swaption_skew", 1),
        ("rolling_zscore_percentile", 2),
        ("yield_momentum_bands", 2),
        ("curve_inversion_episodes", 2),
        ("yield_calendar_effects", 2),
        ("asof_known_readings", 2),
        ("garch_volatility", 2),
    ],
)
def test_jobs_have_expected_shuffle_count(spark, sample, name, shuffles):
    assert (
        len(
            re.findall(
                r"\bExchange ", get_physical_plan(jobs()[name](spark, sample.path))
            )
        )
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    ["monthly_mean_yield", "spread_series_pair", "asof_join_positions"],
)
def test_jobs_do_not_force_broadcast_of_fact_tables(spark, sample, name):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(jobs()[name](spark, sample.path))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    market_df = read_input(spark, sample.path, "market_data")
    plan = get_physical_plan(
        apply_filters(market_df, RECENT_RATES_AND_FX, columns=["date", "value"])
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    for predicate in (
        "In(asset_class",
        "LessThanOrEqual(value",
        "LessThan(date",
        "LessThan(_loaded_at",
    ):
        assert predicate in pushed_filters
    assert "indicator" not in read_schema


def test_partition_column_filter_prunes_partitions(spark, sample, lake):
    stored_df = lake.store_declared(
        declared.MARKET_DATA, read_input(spark, sample.path, "market_data")
    )
    plan = get_physical_plan(stored_df.filter(F.col("asset_class") == "FX"))
    assert "asset_class" in re.search(r"PartitionFilters: (.*), PushedFilters", plan)[1]


def test_high_cardinality_columns_are_limited_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(jobs()["profile_categories"](spark, sample.path)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 7 > 0, F.col("id") % 200
    )
    skewed_df = spark.range(9000, numPartitions=16).withColumn("key", skewed_key)
    lookup_df = spark.range(150).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    )

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skewed_series_is_written_by_multiple_tasks(spark, lake):
    series_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200)
    feed_df = spark.range(90_000, numPartitions=8).select(
        series_id.cast("string").alias("series_id"),
        F.lit("2024-01-05").alias("date"),
        F.hash("id").cast("string").alias("value"),
        F.localtimestamp().alias("fetched_at"),
    )
    catalog_rows = [(n, str(n), "MARKET", True) for n in range(200)]
    catalog_df = make_input_df(
        spark, "series_catalog", "line_no series_id feed active", catalog_rows
    )
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | small_partition_settings):
        written_df = ingest(lake, feed_df, catalog_df, feeds="market").written["MARKET"]
    assert written_df.count() == 90_000
    assert (
        written_df.filter("series_id = '0'")
        .select(F.input_file_name())
        .distinct()
        .count()
        >= 4
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in Path(file).parts


def test_matching_prunes_scan_to_batch_series_and_date_ranges(spark, sample, lake):
    spec = declared.ECONOMIC_INDICATORS
    lake.store_declared(spec, read_input(spark, sample.path, "economic_indicators"))
    batch_keys = [("A", date(2024, 11, 1)), ("B", date(2024, 12, 1))]
    keys_df = create_small_df(
        spark, batch_keys, "series_id string, observation_date date"
    )
    plan = get_physical_plan(lake.table(spec.full_name).matching(keys_df))
    partition_filters, pushed_filters = re.search(
        r"PartitionFilters: (.*), PushedFilters: (.*)", plan
    ).groups()
    assert ">= 2024-01" in partition_filters and "<= 2024-01" in partition_filters
    assert "GreaterThanOrEqual(observation_date,2024-11-01)" in pushed_filters
    assert "LessThanOrEqual(series_id,B)" in pushed_filters


def test_resample_reads_input_once_even_with_large_buckets(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    daily_df = spark.range(600, numPartitions=2).selectExpr(
        "date_from_unix_date(id) t", "1d * id x"
    )
    instrumented_df = daily_df.mapInArrow(count_rows, daily_df.schema)
    result_df = resample(
        instrumented_df,
        "t",
        ["x"],
        ["DAY", "YEAR"],
        dense=True,
        median_rows_per_task=100,
    )
    assert len(result_df.collect()) == 602 and rows_read.value == 600
