"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tenorlake.plans.registry import with_cleaned_inputs
from tenorlake.sources.inputs import INPUTS

LOADED = datetime(2024, 1, 1)


class DataFolder:
    """A directory of Parquet input tables, each also registered as a DuckDB view."""

    def __init__(self, folder):
        self.path = str(folder)
        self.duck = duckdb.connect()
        for name in INPUTS:
            self.duck.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def rows(self, query):
        """Run a query against the tables and their cleaned views, returning rows as dicts."""
        return self.duck.sql(with_cleaned_inputs(query)).to_arrow_table().to_pylist()


def make_input_table(name, rows):
    """Build an Arrow table with an input's schema. Omitted columns are null, except load times."""
    schema = to_arrow_schema(INPUTS[name].schema)
    return pa.Table.from_pylist(
        [{"_loaded_at": LOADED, "fetched_at": LOADED, **r} for r in rows], schema
    )


def make_input_df(spark, name, columns, rows, **constants):
    """Build a DataFrame with an input's schema from tuples for the space-separated ``columns``."""
    records = [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]
    return spark.createDataFrame(make_input_table(name, records), INPUTS[name].schema)


def write_tables(folder, tables):
    """Write every input table as Parquet; any missing from ``tables`` are written empty."""
    for name in INPUTS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )


def weekdays(start_date, count):
    """Return the first ``count`` weekdays on or after ``start_date``."""
    days = (start_date + timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def day(day_of_month):
    """Return the date for the given day of January 2024."""
    return date(2024, 1, day_of_month)


def to_records(result):
    """Return the rows of a DataFrame, Arrow table or list as dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in to_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(to_records(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stage_totals(spark):
    """Yield a dict that is populated on exit with input and shuffle metrics for the block's stages."""
    sc, totals = spark.sparkContext._jsc.sc(), {}
    start_stage_id = sc.dagScheduler().nextStageId()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    end_stage_id = sc.dagScheduler().nextStageId()
    stages = [
        sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(start_stage_id, end_stage_id)
    ]
    totals["rows_read"] = sum(stage.inputRecords() for stage in stages)
    totals["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    totals["rows_fetched"] = sum(stage.shuffleReadRecords() for stage in stages)
    task_lists = (
        sc.statusStore().taskList(s.stageId(), s.attemptId(), 10_000) for s in stages
    )
    task_metrics = (
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    shuffle_read_counts = (
        metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
    )
    totals["most_rows_fetched"] = max(shuffle_read_counts, default=0)


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    floats = [value for value in values if isinstance(value, float)]
    return non_floats, [
        (math.isnan(n), 0 if math.isnan(n) else round(n, 7)) for n in floats
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
