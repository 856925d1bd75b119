"""Fetch series from any provider on the executors, returning failures as error rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenorlake.functions.periods import timestamp_ntz_literal
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.vectorized import register_pickle_by_value
from tenorlake.session import materialize

# A source takes a series ID, a start date and an end date, and returns a table with the columns
# ``date`` and ``value``. With ``releases=True``, it returns every release published by the end
# date, and adds ``realtime_start`` and optionally ``realtime_end``. It may include a
# ``fetched_at`` column, and it raises an exception on failure.
Source = Callable[..., pa.Table | pd.DataFrame]

_DATE_COLUMNS = ("date", "realtime_start", "realtime_end")
_RESPONSE_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "releases": pa.bool_(),
        **dict.fromkeys((*_DATE_COLUMNS, "value", "error"), pa.string()),
        "fetched_at": pa.timestamp("us"),
    }
)
_REQUEST_KEYS = ["series_id", "releases"]
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Provider:
    """Connection configuration for a source.

    Attributes:
        connect: Opens the source. Called lazily, once per task, on the first request.
        connections: Number of tasks that send requests concurrently, for rate-limited providers.
        prepare: Hook to split or extend the requests, rows of ``series_id``, ``releases``,
            ``first`` and ``last``. Added columns are passed to the source as keyword arguments.
    """

    connect: Callable[[], Source]
    connections: int | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests


def fetch_series(
    series: DataFrame,
    provider: Provider,
    start: date,
    end: date,
    *,
    stop_on_error: bool = False,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Fetch each ``series_id`` from a provider for ``start`` through ``end``.

    The result is a landed feed, ready to be ingested. A series with any failed request returns a
    single row with the ``error`` instead of its observations. Responses are materialized, so
    actions on the result never call the provider again.

    Args:
        series: One row per series. An optional ``releases`` column requests its revision history.
            An optional ``page_days`` column paginates a series that is too large for one response
            into requests of that many days, which run in parallel.
        stop_on_error: Fail the job at the first failure.
        fetched_at: Fetch timestamp for rows where the source provides none; defaults to now.
    """
    register_pickle_by_value()
    connect = provider.connect

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_source = cache(connect)
        buffer = []
        buffered_rows = 0
        for request in _iter_requests(batches):
            buffer.append(_execute_request(get_source, request, stop_on_error))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= _ROWS_PER_BATCH:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    num_partitions = (
        provider.connections or series.sparkSession.sparkContext.defaultParallelism
    )
    requests = provider.prepare(
        _build_requests(series, start, end).repartition(num_partitions)
    )
    schema = from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
    responses = materialize(requests.mapInArrow(fetch_partition, schema), "answers")
    error_rows = responses.where(F.isnotnull("error"))
    failures = error_rows.groupBy(*_REQUEST_KEYS).agg(F.min("error").alias("error"))
    fetch_time = F.coalesce(
        "fetched_at", timestamp_ntz_literal(fetched_at or datetime.now())
    )
    successes = lookup_join(responses, failures, _REQUEST_KEYS, "anti")
    return successes.unionByName(failures, allowMissingColumns=True).withColumn(
        "fetched_at", fetch_time
    )


def _build_requests(series: DataFrame, start: date, end: date) -> DataFrame:
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}.")
    page_days = F.lit((end - start).days + 1)
    releases = F.lit(False)
    if "releases" in series.columns:
        releases = F.coalesce("releases", releases)
    if "page_days" in series.columns:
        # Release requests are not paginated, as a page's end date would exclude later releases.
        page_days = F.coalesce(
            F.when(~releases, F.col("page_days").cast("int")), page_days
        )
    page_starts = F.sequence(F.lit(start), F.lit(end), F.make_dt_interval(page_days))
    page_end = F.least(F.date_add("first", page_days - 1), F.lit(end))
    paged = series.withColumn("first", F.explode(page_starts))
    return paged.select(
        "series_id", releases.alias("releases"), "first", page_end.alias("last")
    )


def _iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict of Python values, leaving array columns as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            values = (
                v.values if isinstance(v, pa.ListScalar) else v.as_py() for v in row
            )
            yield dict(zip(batch.column_names, values, strict=True))


def _execute_request(
    get_source: Callable[[], Source], request: dict, stop_on_error: bool
) -> pa.Table:
    request_key = {name: request.pop(name) for name in _REQUEST_KEYS}
    start = request.pop("first")
    end = request.pop("last")
    options = {**request, "releases": True} if request_key["releases"] else request
    try:
        return _to_feed_schema(
            pa.table(get_source()(request_key["series_id"], start, end, **options)),
            request_key,
        )
    except Exception as error:
        if stop_on_error:
            raise
        error_row = {**request_key, "error": f"{type(error).__name__}: {error}"}
        return pa.Table.from_pylist([error_row], _RESPONSE_SCHEMA)


def _to_feed_schema(response: pa.Table, request_key: dict) -> pa.Table:
    columns = {
        name: pa.repeat(value, response.num_rows) for name, value in request_key.items()
    }
    optional_columns = {*_DATE_COLUMNS, "fetched_at"}.intersection(
        response.column_names
    )
    for name in {"date", "value", *optional_columns}:
        needs_date_cast = name in _DATE_COLUMNS and pa.types.is_timestamp(
            response[name].type
        )
        columns[name] = (
            response[name].cast(pa.date32()) if needs_date_cast else response[name]
        )
    arrays = [
        columns.get(field.name, pa.nulls(response.num_rows, field.type))
        for field in _RESPONSE_SCHEMA
    ]
    return pa.table(arrays, schema=_RESPONSE_SCHEMA)
