"""Tests for atomic table writes, lossless storage and idempotent lake setup."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenorlake.lake import declared, dictionary, setup
from tenorlake.lake.layout import Layout
from tenorlake.lake.store import Lake
from tenorlake.plans import maintenance
from tenorlake.session import create_small_df
from tenorlake.sources.inputs import INPUTS
from tests.awkward import EDGE_CASE_TEXT
from tests.support import assert_same_rows, day, make_input_df, to_sorted_tuples

LABEL_LAYOUT = Layout("label", cluster_by=("key",), sort_by=("key",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "key int, label string, value double"
    )


@pytest.fixture
def table(lake, rows):
    sample_table = lake.table("raw.sample")
    sample_table.replace(
        rows(
            (1, "A", 1.0),
            (1, "A", 1.5),
            (2, "A", 2.0),
            (3, "B", 3.0),
            (None, None, 0.0),
        ),
        LABEL_LAYOUT,
    )
    return sample_table


def get_data_files(table, condition="true"):
    return {
        row[0]
        for row in table.read().filter(condition).select(F.input_file_name()).collect()
    }


def test_partition_values_round_trip(lake, rows):
    labels = [
        *EDGE_CASE_TEXT,
        None,
        "007",
        "note",
        "NOTE",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    expected = [(key, label, 1.0) for key, label in enumerate(labels)]
    assert (
        to_sorted_tuples(lake.store("raw.sample", rows(*expected), LABEL_LAYOUT))
        == expected
    )
    assert list(Path(lake.path("raw.sample")).glob("*/label=30D/*.snappy.parquet"))


def test_time_series_table_is_partitioned_and_overwritten_by_month(spark, lake):
    quotes = [("A", day(5)), ("B", date(2024, 2, 1)), ("C", None)]
    prices = lake.declared(declared.TREASURY_PRICES)
    assert prices.read().columns == [*declared.TREASURY_PRICES.schema.names, "month"]
    prices.append(make_input_df(spark, "treasury_prices", "cusip date", quotes))
    is_january = F.col("month") == "2024-01"
    prices.merge(
        prices.read().filter(is_january).withColumn("cusip", F.lit("Z")),
        within=is_january,
    )
    expected = [("B", "2024-02"), ("C", None), ("Z", "2024-01")]
    assert to_sorted_tuples(prices.read(), "cusip", "month") == expected
    assert len(list(Path(prices.path).glob("*/month=2024-02/*.parquet"))) == 1


def test_append_matches_columns_by_name(spark, table):
    table.append(create_small_df(spark, [(9.0, 9)], "value double, key int"))
    assert (9, None, 9.0) in to_sorted_tuples(table.read())
    with pytest.raises(ValueError, match="surprise"):
        table.append(create_small_df(spark, [(9, 9)], "key int, surprise int"))


def test_upsert_replaces_all_matching_rows_across_partitions(table, rows):
    expected = [
        (None, None, 0.0),
        (1, "A", 10.0),
        (2, "A", 2.0),
        (3, "C", 30.0),
        (4, "A", 4.0),
    ]
    for _ in range(2):
        table.merge(rows((1, "A", 10.0), (3, "C", 30.0), (4, "A", 4.0)), on=["key"])
        assert to_sorted_tuples(table.read()) == expected


def test_partition_overwrite_leaves_other_partitions_untouched(table, rows):
    other_partition_files = get_data_files(table, "label IS DISTINCT FROM 'A'")
    table.merge(rows((7, "A", 7.0)), within=F.col("label") == "A")
    assert to_sorted_tuples(table.read(), "key") == [(None,), (3,), (7,)]
    assert get_data_files(table, "label IS DISTINCT FROM 'A'") == other_partition_files


@pytest.mark.parametrize("change", ["append", "merge", "replace"])
def test_failed_write_leaves_table_unchanged(table, rows, change):
    before = to_sorted_tuples(table.read())
    failing_df = (
        rows((1, "A", 1.0))
        .repartition(2)
        .withColumn("value", F.raise_error("label").cast("double"))
    )
    args = {"append": (), "merge": (["key"],), "replace": (LABEL_LAYOUT,)}[change]
    with pytest.raises(PySparkException):
        getattr(table, change)(failing_df, *args)
    assert to_sorted_tuples(table.read()) == before


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    table, rows, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    before = to_sorted_tuples(table.read())
    monkeypatch.setattr("tenorlake.lake.files.Folder.create_text", interrupt_commit)
    with pytest.raises(InterruptedError):
        table.merge(rows((1, "A", 10.0)), on=["key"])
    assert to_sorted_tuples(table.read()) == before
    assert table.unused_folders()


def test_reads_are_snapshot_isolated_and_compaction_preserves_rows(table, rows):
    snapshot_df = table.read()
    version = table.version()
    table.append(rows((5, "A", 5.0)))
    assert to_sorted_tuples(table.written_since(version)) == [(5, "A", 5.0)]
    table.merge(rows((1, "A", 10.0)), on=["key"])
    before_compaction = to_sorted_tuples(table.read())
    table.compact()
    assert to_sorted_tuples(table.read()) == before_compaction
    assert to_sorted_tuples(snapshot_df, "value") == [
        (0.0,),
        (1.0,),
        (1.5,),
        (2.0,),
        (3.0,),
    ]


def test_external_files_are_read_but_never_modified(spark, lake, rows, tmp_path):
    original_df = rows((1, "A", 1.0), (2, "B", 2.0))
    original_df.coalesce(1).write.parquet(str(tmp_path / "history"))
    table = lake.table("raw.sample")
    table.create(original_df.schema, LABEL_LAYOUT, adopt=[str(tmp_path / "history")])
    table.merge(rows((1, "A", 10.0)), on=["key"])
    assert to_sorted_tuples(table.read()) == [(1, "A", 10.0), (2, "B", 2.0)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "history")), original_df)


def test_copied_lake_returns_same_rows(spark, lake, table, rows, tmp_path):
    table.merge(rows((1, "A", 10.0)), on=["key"])
    shutil.copytree(lake.root, tmp_path / "else where")
    assert_same_rows(
        Lake(spark, str(tmp_path / "else where")).read("raw.sample"), table.read()
    )


def test_setup_preserves_raw_rows_unless_overwrite_is_set(spark, lake, tmp_path):
    (tmp_path / "countries.csv").write_text('code,name\r\nXA,"Aland, North"\r\n\r\n')
    catalog_df = make_input_df(
        spark, "series_catalog", "feed series_id", [("ECONOMIC", "E")]
    )
    statuses = setup.initialize(lake, str(tmp_path), catalog_df)
    assert statuses == {
        "countries.csv": "LOADED",
        "sources.csv": "MISSING",
        "swap_conventions.csv": "MISSING",
    }

    market = lake.declared(declared.MARKET_DATA)
    market.append(
        make_input_df(spark, "market_data", "series_id date", [("S", day(2))])
    )
    setup.initialize(lake, str(tmp_path), catalog_df)
    assert market.read().count() == 1
    assert to_sorted_tuples(lake.read("ref.countries"), "country_name") == [
        ("Aland, North",)
    ]
    assert lake.read(dictionary.TABLE_DICTIONARY).count() == len(declared.ALL_TABLES)

    setup.initialize(lake, str(tmp_path), catalog_df, overwrite=True)
    assert market.read().count() == 0


def test_unreadable_reference_file_is_reported_and_skipped(lake, tmp_path):
    # Simulate a corrupt gzip file.
    (tmp_path / "countries.csv").mkdir()
    (tmp_path / "countries.csv" / "part.gz").write_bytes(b"not an archive")
    (tmp_path / "sources.csv").write_text("code\nALPHA")
    statuses = setup.load_reference_files(lake, str(tmp_path))
    assert (statuses["countries.csv"], statuses["sources.csv"]) == (
        "UNREADABLE",
        "LOADED",
    )


def test_every_declared_column_has_a_comment(spark):
    for spec in (*declared.ALL_TABLES, *INPUTS.values()):
        assert all(field.metadata["comment"] for field in spec.schema), spec.name


def test_table_inventory_profiles_every_stored_table(spark, awkward, lake):
    for _ in range(2):
        inventory = maintenance.table_inventory(
            spark, awkward.path, lake_dir=lake.root
        ).collect()
    assert len(inventory) == lake.read(dictionary.TABLE_DICTIONARY).count() == 9
    for entry in inventory:
        date_col = entry.primary_date_column
        expected_stats = awkward.duck.sql(
            f"SELECT count(*), min({date_col}), max({date_col}) FROM {entry.table_name}"
        )
        assert (
            entry.row_count,
            entry.first_date,
            entry.last_date,
        ) == expected_stats.fetchall()[0]
        assert entry.has_revisions == (entry.table_name == "economic_indicators")
    metadata_by_table = {
        e.table_name: (e.temporal_grain, e.partition_column) for e in inventory
    }
    assert metadata_by_table == {
        "market_data": ("DAILY", "asset_class"),
        "treasury_yields": ("DAILY", "curve_type"),
        "economic_indicators": ("MIXED", "category"),
        "treasury_auctions": ("EVENT_BASED", "security_type"),
        "treasury_prices": ("DAILY", "date"),
        "treasury_futures": ("DAILY", "contract_type"),
        "swap_rates": ("DAILY", "curve_type"),
        "swaption_vols": ("DAILY", "date"),
        "trader_positions": ("WEEKLY", "contract"),
    }


def test_column_inventory_counts_nulls_and_flags_roles(spark, awkward):
    inventory_df = maintenance.column_inventory(spark, awkward.path)
    expected = awkward.rows("""
        SELECT table_name, column_name, kind AS data_type,
          column_name IN ('date', 'observation_date') AS is_primary_date,
          column_name LIKE 'realtime%' AS is_revision_timestamp,
          column_name = '_loaded_at' AS is_system_metadata,
          column_name IN ('asset_class', 'curve_type', 'category') AS is_partition_key,
          count(*) - count(text) AS null_count
        FROM cells WHERE table_name IN ('market_data', 'treasury_yields', 'economic_indicators')
        GROUP BY ALL
    """)
    assert_same_rows(inventory_df.drop("description"), expected)
