"""DataFrame helpers shared by the corpus operators.

Operators work on narrow tables of keys and hashes, and shuffle text as little as possible. Any
key may be skewed, such as a text that makes up a third of the corpus. Per-key totals therefore
use aggregates, which combine map-side before the shuffle, and are materialized before being joined
back: adaptive query execution only splits skewed partitions in a join of two plain scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorlake.operators.lookup import fits_broadcast
from tenorlake.operators.vectorized import register_pickle_by_value
from tenorlake.session import materialize

STEP_SETTINGS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow buffers are off-heap in both the JVM and Python, and stay at their peak size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}
# Broadcasting this much data is far cheaper than shuffling the corpus text.
MAX_BROADCAST_BYTES = 16 << 20


def store(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with _temporary_conf(df.sparkSession, STEP_SETTINGS):
        return materialize(df, step_name)


def materialize_join_keys(keys: DataFrame, step_name: str) -> DataFrame:
    """Materialize a narrow key table before joining it to document text.

    A table of at most ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling the text. A larger
    one uses a shuffle join.
    """
    materialized = store(keys, step_name)
    return (
        F.broadcast(materialized)
        if fits_broadcast(materialized, MAX_BROADCAST_BYTES)
        else materialized
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
    rows_at_once: int = 512,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using Arrow for input and output.

    Only ``rows_at_once`` rows are held as Python objects at a time. Invalid UTF-8 bytes in string
    columns are converted to the Unicode replacement character.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                columns = batch.slice(start, rows_at_once).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(iter_rows(batches)))
        while rows := list(islice(results, rows_at_once)):
            yield pa.record_batch(
                [list(c) for c in zip(*rows, strict=True)], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    utf8_columns = {
        name: F.make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(utf8_columns).mapInArrow(transform_batches, schema)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_columns: str) -> Column:
    """Build a compact join key that identifies a document even if ids are null or duplicated.

    Rows share a key only if they match on ``doc_id``, ``text`` and any ``extra_columns``.
    """
    return F.concat_ws(
        ":", document_id(), F.xxhash64(text_or_empty(), *extra_columns)
    ).alias("row_key")


def with_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_columns), F.struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, which has every row's ``row_key``.

    If rows share a key but have different flags, one is kept, chosen by a hash of its columns.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    dropped_keys = materialize_join_keys(
        flags_by_key.where("NOT all_stay").drop("all_stay"), "dropped-keys"
    )
    rows = with_row_key(docs)
    duplicate_keys = dropped_keys.where("one_stays")
    result = rows.join(dropped_keys, "row_key", "anti")
    if not duplicate_keys.isEmpty():
        min_hash_row = F.min_by(
            "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        )
        result = result.union(
            rows.join(duplicate_keys, "row_key", "semi")
            .groupBy("row_key")
            .agg(min_hash_row)
        )
    return result.select("row.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
