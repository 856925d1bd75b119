"""Set up, load, check and query a lake from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorlake.analytics.derived import refresh_derived
from tenorlake.functions.periods import FREQUENCIES
from tenorlake.ingest import models
from tenorlake.ingest.fetching import fetch_and_ingest
from tenorlake.ingest.landed import MIN_DATE, DateRange
from tenorlake.ingest.loader import CorruptSeriesError, Mode, ingest
from tenorlake.ingest.refresh import build_models, create_views, refresh
from tenorlake.ingest.vendor import load_vendor_rows
from tenorlake.lake import declared, setup
from tenorlake.lake.store import Lake
from tenorlake.operators import profile
from tenorlake.operators.filters import DayRange, NumberRange, OneOf
from tenorlake.operators.resample import METHODS, resample
from tenorlake.operators.reshape import with_parsed_time
from tenorlake.plans.registry import jobs
from tenorlake.session import build_session
from tenorlake.sources.csv_files import export_csv
from tenorlake.sources.inputs import (
    FORMAT_OPTIONS,
    INPUTS,
    LAKE_TABLES,
    read_input,
    reference_folder,
)
from tenorlake.sources.provider import Provider
from tenorlake.streaming.landing import CheckpointMismatchError, read_landing_stream
from tenorlake.streaming.market import load_market_fetches
from tenorlake.streaming.running import RUNNING_AGGREGATES

_MAX_DISPLAY_ROWS = 40
_ALL_ROWS = 2**31 - 2
_RAW_TABLES = {
    spec.name: spec for spec in (*declared.RAW_TABLES, *declared.OPTIONAL_RAW_TABLES)
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test failed, and 2 for bad input."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.command(options) or 0
    except (
        ValueError,
        FileNotFoundError,
        CorruptSeriesError,
        CheckpointMismatchError,
    ) as error:
        parser.exit(2, f"error: {error}\n")


def _init(options: argparse.Namespace) -> None:
    """Create the lake's tables and fill its reference data, calendar and dictionary."""
    lake = _open_lake(options)
    catalog = read_input(lake.spark, options.data, "series_catalog")
    files = options.reference or reference_folder(lake.spark, options.data)
    setup.initialize(lake, files, catalog, overwrite=options.overwrite)
    # With these two, jobs can run on the lake alone.
    lake.store_declared(LAKE_TABLES["series_catalog"], catalog)
    with suppress(FileNotFoundError):
        lines = read_input(
            lake.spark, options.reference or options.data, "reference_lines"
        )
        lake.store_declared(LAKE_TABLES["reference_lines"], lines)
    _status(options)


def _status(options: argparse.Namespace) -> None:
    """Show the size and date span of every declared table."""
    _show(setup.status(_open_lake(options)).orderBy("schema_name", "table_name"))


def _ingest(options: argparse.Namespace) -> None:
    """Load the landed feed into the raw tables."""
    lake = _open_lake(options)
    result = ingest(
        lake,
        *_read_feed_and_catalog(lake.spark, options),
        feeds=options.feeds,
        days=DateRange(options.start, options.end),
        mode=options.mode,
        stop_on_error=options.stop_on_error,
    )
    _show_outcomes(result.report)


def _fetch(options: argparse.Namespace) -> None:
    """Ask your own source for the catalogue's series, and load its answers."""
    lake = _open_lake(options)
    result = fetch_and_ingest(
        lake,
        Provider(pkgutil.resolve_name(options.source), options.connections),
        read_input(lake.spark, options.data, "series_catalog"),
        feeds=options.feeds,
        days=DateRange(options.start, options.end),
        mode=options.mode,
        stop_on_error=options.stop_on_error,
    )
    _show_outcomes(result.report)


def _refresh(options: argparse.Namespace) -> int:
    """Update every feed, rebuild the models and test them."""
    lake = _open_lake(options)
    days = DateRange(options.start, options.end)
    result = refresh(lake, *_read_feed_and_catalog(lake.spark, options), days=days)
    _show_outcomes(result.report)
    return _report_tests(result.test_results)


def _build(options: argparse.Namespace) -> int:
    """Rebuild both fact tables from the raw tables as they are, and test the models."""
    lake = _open_lake(options)
    raw = (
        lake.declared(spec).read()
        for spec in (declared.MARKET_DATA, declared.TREASURY_YIELDS)
    )
    lake.store(f"marts.{models.MARKET_FACT}", models.market_fact(*raw))
    return _report_tests(models.run_data_tests(lake, build_models(lake)))


def _stream(options: argparse.Namespace) -> None:
    """Load the market fetches that have landed in a folder since the last call."""
    lake = _open_lake(options)
    fetches = read_landing_stream(
        lake.spark, options.landing, INPUTS["series_feed"].schema, options.format
    )
    catalog = read_input(lake.spark, options.data, "series_catalog")
    load_market_fetches(lake, fetches, catalog, DateRange(options.start, options.end))


def _follow(options: argparse.Namespace) -> None:
    """Bring a running aggregate up to date with the files that have landed in a folder."""
    lake = _open_lake(options)
    aggregate = RUNNING_AGGREGATES[options.aggregate]
    schema = INPUTS[aggregate.source].schema
    aggregate.update(
        lake, read_landing_stream(lake.spark, options.landing, schema, options.format)
    )
    _write_or_show(aggregate.read(lake), options)


def _load(options: argparse.Namespace) -> None:
    """Append a vendor's file to a raw table, matching columns by name."""
    lake = _open_lake(options)
    reader = lake.spark.read.format(options.format).options(
        **FORMAT_OPTIONS[options.format]
    )
    load = load_vendor_rows(lake, _RAW_TABLES[options.table], reader.load(options.file))
    counts = (
        f"Loaded {load.accepted.count()} rows and set {load.rejected.count()} aside"
    )
    print(f"{load.table}: {counts}.")


def _derive(options: argparse.Namespace) -> None:
    """Build the spread, volatility and positioning tables, or bring them up to date."""
    refresh_derived(_open_lake(options))
    _status(options)


def _sql(options: argparse.Namespace) -> None:
    """Query the lake in Spark SQL; the table raw.us_market_data is called raw_us_market_data."""
    lake = _open_lake(options)
    create_views(lake)
    _write_or_show(lake.spark.sql(options.statement), options)


def _profile(options: argparse.Namespace) -> None:
    """Show the roles, ranges and pick lists of a lake table's columns."""
    rows = _open_lake(options).read(options.table)
    for describe in (profile.column_roles, profile.column_ranges, profile.pick_lists):
        # Each report has a few rows per column, so it is shown in full.
        report = describe(rows)
        if options.output:
            report.write.parquet(f"{options.output}/{describe.__name__}")
        else:
            report.show(_ALL_ROWS, truncate=60)


def _resample(options: argparse.Namespace) -> None:
    """Resample a lake table: as a whole with its empty periods, or for each group."""
    rows = _open_lake(options).read(options.table)
    time = options.time
    if options.time_formats:
        rows = with_parsed_time(rows, time, options.time_formats)
        time = "parsed_time"
    resampled = resample(
        rows,
        time,
        options.values,
        [options.frequency],
        keys=options.by,
        methods=options.methods,
        dense=not options.by,
    )
    _write_or_show(resampled.orderBy(*options.by, "bucket"), options)


def _export(options: argparse.Namespace) -> None:
    """Filter a lake table and write it as CSV in time order."""
    filters = [
        *(OneOf(column, values) for column, *values in options.one_of),
        *(NumberRange(column, *map(float, ends)) for column, *ends in options.between),
        *(
            DayRange(column, *map(date.fromisoformat, ends))
            for column, *ends in options.days
        ),
    ]
    exported = export_csv(
        _open_lake(options).read(options.table),
        options.output,
        options.time,
        filters=filters,
        columns=options.columns,
        hide_incomplete=options.hide_incomplete,
    )
    print(f"Wrote {exported.count()} rows to {options.output}.")


def _compact(options: argparse.Namespace) -> None:
    """Merge a table's small files, and list the folders that it no longer reads."""
    table = _open_lake(options).table(options.table)
    table.compact()
    print("\n".join(table.unused_folders()))


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder or a lake."""
    job = jobs().get(options.job)
    if job is None:
        raise ValueError(
            f"There is no job {options.job!r}; the command 'jobs' lists them."
        )
    settings = {"lake_dir": options.lake} if options.lake else {}
    if settings and "lake_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{options.job} takes no lake; use --output to keep its result."
        )
    _write_or_show(job(build_session(), options.data, **settings), options)


def _build_parser() -> argparse.ArgumentParser:
    lake, data, days, table, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="folder of the lake")
    data.add_argument("--data", required=True, help="folder of the input tables")
    days.add_argument(
        "--start", type=date.fromisoformat, default=MIN_DATE, help="first day"
    )
    days.add_argument(
        "--end", type=date.fromisoformat, default=date.today(), help="last day"
    )
    table.add_argument("table", help="a name such as raw.us_market_data")
    output.add_argument("--output", help="new folder for the result as Parquet")
    parser = argparse.ArgumentParser(prog="tenorlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    init = add(_init, lake, data)
    init.add_argument(
        "--reference", help="folder of the CSV files, if not the data folder"
    )
    init.add_argument(
        "--overwrite", action="store_true", help="empty the raw tables too"
    )

    fetch = add(_fetch, lake, data, days)
    fetch.add_argument("source", help="module:function that opens the source")
    fetch.add_argument(
        "--connections", type=int, help="how many tasks ask at the same time"
    )
    for feed in (add(_ingest, lake, data, days), fetch):
        feed.add_argument(
            "--feeds", default="all", help="comma list of market, curve and economic"
        )
        feed.add_argument(
            "--mode", choices=[mode.value for mode in Mode], default=Mode.UPDATE
        )
        feed.add_argument(
            "--stop-on-error", action="store_true", help="fail on a corrupt series"
        )

    follow = add(_follow, lake, output)
    follow.add_argument("aggregate", choices=RUNNING_AGGREGATES)
    for stream in (add(_stream, lake, data, days), follow):
        stream.add_argument(
            "--landing", required=True, help="folder in which files land"
        )
        stream.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")

    load = add(_load, lake)
    load.add_argument("table", choices=_RAW_TABLES)
    load.add_argument("file")
    load.add_argument("--format", choices=FORMAT_OPTIONS, default="csv")

    export = add(_export, lake, table)
    export.add_argument("--output", required=True, help="new folder for the CSV files")
    export.add_argument("--time", default="date", help="column to sort by")
    export.add_argument("--columns", nargs="+")
    repeatable = {"action": "append", "default": []}
    export.add_argument(
        "--one-of", nargs="+", metavar=("COLUMN", "VALUE"), **repeatable
    )
    export.add_argument(
        "--between", nargs=3, metavar=("COLUMN", "LOW", "HIGH"), **repeatable
    )
    export.add_argument(
        "--days", nargs=3, metavar=("COLUMN", "FIRST", "LAST"), **repeatable
    )
    export.add_argument(
        "--hide-incomplete", action="store_true", help="drop rows with a null"
    )

    periods = add(_resample, lake, table, output)
    periods.add_argument("--time", default="date")
    periods.add_argument(
        "--time-formats", nargs="+", help="for a text column, as in dd/MM/yyyy"
    )
    periods.add_argument("--values", nargs="+", default=["value"])
    periods.add_argument(
        "--frequency", type=str.upper, choices=FREQUENCIES, default="MONTH"
    )
    periods.add_argument("--methods", nargs="+", choices=METHODS, default=["mean"])
    periods.add_argument("--by", nargs="+", default=[], help="grouping columns")

    run = add(_run, data, output)
    run.add_argument("job")
    run.add_argument("--lake", help="lake in which the job stores its tables")

    add(_refresh, lake, data, days)
    add(_build, lake)
    add(_derive, lake)
    add(_status, lake)
    add(_sql, lake, output).add_argument("statement")
    add(_profile, lake, table, output)
    add(_compact, lake, table)
    add(_jobs)
    return parser


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(build_session(), options.lake)


def _read_feed_and_catalog(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    return [
        read_input(spark, options.data, name)
        for name in ("series_feed", "series_catalog")
    ]


def _report_tests(results: DataFrame) -> int:
    _show(results.orderBy("passed", "model", "column_name"))
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show_outcomes(report: DataFrame) -> None:
    _show(report.groupBy("feed", "outcome").count().orderBy("feed", "outcome"))


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=60)
