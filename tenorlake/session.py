"""Spark sessions, shared scratch storage, and helpers for running jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Time series compress well, so even a small partition holds many rows to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One series can dominate a table, so skewed join partitions must be split.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Only the DataSource V2 Parquet reader supports aggregate pushdown to file statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the library is tuned for."""
    builder = SparkSession.builder.appName("tenorlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that reads count, min and max from Parquet footers.

    Pushdown applies when a query filters only on partition columns. Other queries scan the rows
    as usual.
    """
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **_AGGREGATE_PUSHDOWN_SETTINGS}.items():
        # Keys outside spark.* are file system settings, such as credentials.
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tenorlake-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item as concurrent, independent Spark jobs, preserving input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
