"""End-to-end CLI tests, from initialising an empty lake to analysing the loaded data."""

import json
from datetime import date

import pyarrow as pa
import pytest

from tenorlake.cli import main
from tenorlake.lake.declared import MARKET_DATA
from tenorlake.plans.registry import jobs
from tenorlake.session import create_small_df
from tests.support import make_input_df


def test_init_ingest_export_and_run_end_to_end(spark, awkward, lake, tmp_path, capsys):
    lake_args = ["--lake", lake.root]
    source_args = [*lake_args, "--data", awkward.path]
    assert main(["init", *source_args]) == 0
    initial_load_args = ["--feeds", "Market", "--mode", "full", "--end", "2024-10-04"]
    assert main(["ingest", *source_args, *initial_load_args]) == 0
    initial_count = lake.read("raw.us_market_data").count()
    assert "INSERTED" in capsys.readouterr().out

    # The staged yields have no maturity, so a data test fails.
    assert main(["refresh", *source_args]) == 1
    assert main(["compact", *lake_args, "raw.us_market_data"]) == 0
    market_df = lake.read("raw.us_market_data")
    assert market_df.count() > initial_count > 0

    filter_args = [
        "--one-of",
        "series_id",
        "BILL",
        "NOTE",
        "--between",
        "value",
        "2",
        "4",
    ]
    main(
        [
            "export",
            *lake_args,
            "raw.us_market_data",
            "--output",
            str(tmp_path / "csv"),
            *filter_args,
        ]
    )
    expected_count = market_df.filter(
        "series_id IN ('BILL', 'NOTE') AND value BETWEEN 2 AND 4"
    ).count()
    assert f"Wrote {expected_count} rows" in capsys.readouterr().out

    main(
        [
            "run",
            "load_summary",
            "--data",
            lake.root,
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "summary")).filter("entity = 'BENCH'").count()
        == 1
    )


def test_ingests_vendor_files_and_streams_landing_files(
    spark, awkward, lake, tmp_path, capsys
):
    (tmp_path / "caps.csv").write_text(
        "volatility,date,note\n0.3,2024-01-02,\nn/a,2024-01-03,x\n"
    )
    main(["load", "us_capfloor_vols", str(tmp_path / "caps.csv"), "--lake", lake.root])
    assert "Loaded 1 rows and set 1 aside" in capsys.readouterr().out
    assert (
        lake.read("raw.us_capfloor_vols").filter("_loaded_at IS NOT NULL").count() == 1
    )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    record = {
        "series_id": "NEW",
        "date": "2024-01-02",
        "value": "1",
        "fetched_at": "2024-01-03",
    }
    (landing_dir / "fetch.json").write_text(json.dumps(record))
    path_args = [
        "--lake",
        lake.root,
        "--data",
        awkward.path,
        "--landing",
        str(landing_dir),
    ]
    for _ in range(2):
        main(["stream", *path_args, "--format", "json"])
    assert lake.read("raw.us_market_data").count() == 1
    landing_args = ["--landing", str(landing_dir), "--format", "json"]
    main(["follow", "hourly_feed_volume", "--lake", lake.root, *landing_args])
    assert "2024-01-03 00:00:00" in capsys.readouterr().out


def test_build_sql_profile_and_resample_on_stored_tables(spark, lake, capsys):
    rows = [(date(2024, 1, 5), 1.0), (date(2024, 1, 8), 4.0), (date(2024, 3, 1), 7.0)]
    labels = {"series_id": "S", "asset_class": "TREASURY", "maturity": "2Y"}
    lake.store_declared(
        MARKET_DATA, make_input_df(spark, "market_data", "date value", rows, **labels)
    )

    def run_cli(*args):
        assert main([*args, "--lake", lake.root]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "false" not in run_cli("build")
    join_clause = "stg_us_market_data JOIN marts_fct_us_market_data USING (date)"
    assert "|24.0|" in run_cli("sql", f"SELECT sum(yield + value) FROM {join_clause}")
    assert "|maturity|2Y|3|" in run_cli("profile", "raw.us_market_data")
    monthly_output = run_cli(
        "resample", "raw.us_market_data", "--frequency", "month", "--methods", "sum"
    )
    assert (
        "|2024-01-3100:00:00|5.0|" in monthly_output
        and "|2024-02-2900:00:00|0.0|" in monthly_output
    )


def test_profile_prints_all_rows_or_writes_parquet(spark, lake, tmp_path, capsys):
    rows = [(f"label {n}",) * 3 + (f"{n + 1:02d}/01/2024",) for n in range(20)]
    lake.store(
        "raw.wide",
        create_small_df(spark, rows, "a string, b string, c string, day string"),
    )
    main(["profile", "raw.wide", "--lake", lake.root])
    assert capsys.readouterr().out.count("label ") == 60
    main(
        [
            "profile",
            "raw.wide",
            "--lake",
            lake.root,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile" / "pick_lists")).count() == 80


def open_test_source():
    """Return a stub provider that supplies one value for any series."""
    return lambda series_id, start, end: pa.table({"date": [end], "value": [1.5]})


def test_fetches_series_from_named_source(spark, awkward, lake):
    path_args = ["--lake", lake.root, "--data", awkward.path]
    main(["fetch", f"{__name__}:open_test_source", *path_args, "--feeds", "market"])
    assert (
        lake.read("raw.us_market_data").filter("series_id = 'SILENT'").first().value
        == 1.5
    )


def test_lists_all_registered_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "load_summary", "--data", str(tmp_path)])
    assert "holds no table" in capsys.readouterr().err
