"""Incrementally process the files added to a landing folder since a job's last run."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorlake.lake.files import Folder
from tenorlake.lake.store import Lake
from tenorlake.lake.table import Progress, Table
from tenorlake.sources.inputs import FORMAT_OPTIONS

# Takes a micro-batch, the target table, and the progress to commit with the write.
BatchWriter = Callable[[DataFrame, Table, Progress], object]


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint is out of sync with its target table."""


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a folder, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema).options(**FORMAT_OPTIONS[file_format])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(file_format).load(folder)


def process_available(
    stream: DataFrame, lake: Lake, job: str, target: str, write_batch: BatchWriter
) -> None:
    """Process all new data in ``stream`` with ``write_batch``, then stop.

    The job's checkpoint is stored in the lake, so the next call resumes from it. Spark may replay
    the last micro-batch after a failure. To keep writes idempotent, the target table commits the
    query ID and batch ID with each batch's rows, and the replayed batch is skipped. Any other
    mismatch between the table and the checkpoint would lose or duplicate rows, so the job fails.
    """
    checkpoint = lake.path(f"checkpoints.{job}")
    recovery_hint = f"Restore {target} and {checkpoint} together, or start both afresh."
    committed_progress = lake.table(target).progress(job)
    if committed_progress and committed_progress["query"] != _read_query_id(
        lake.spark, checkpoint
    ):
        raise CheckpointMismatchError(
            f"The table was written from another checkpoint. {recovery_hint}"
        )

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        table = Table(batch.sparkSession, lake.path(target))
        last_batch_id = (table.progress(job) or {"batch": -1})["batch"]
        if batch_id == last_batch_id + 1:
            query_id = _read_query_id(batch.sparkSession, checkpoint)
            write_batch(batch, table, {job: {"query": query_id, "batch": batch_id}})
        elif batch_id != last_batch_id:
            raise CheckpointMismatchError(
                f"Batch {batch_id} does not follow batch {last_batch_id}. {recovery_hint}"
            )

    query = (
        stream.writeStream.foreachBatch(write_idempotently)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay_deliveries(
    df: DataFrame, folder: str, time_column: str, deliveries: int
) -> Iterator[int]:
    """Write ``df`` to a landing folder in similarly sized deliveries, ordered by ``time_column``.

    Yields each delivery's index after writing it. Rows with the same timestamp are always in the
    same delivery.
    """
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time_column
    )
    quantiles = [step / deliveries for step in range(1, deliveries)]
    bounds = (
        (df.agg(F.percentile_approx(epoch_seconds, quantiles, 100)).first()[0] or [])
        if quantiles
        else []
    )
    delivery_index = sum(
        ((epoch_seconds > bound).eqNullSafe(True).cast("int") for bound in bounds),
        F.lit(0),
    )
    for index in range(len(bounds) + 1):
        df.filter(delivery_index == index).write.mode("append").parquet(folder)
        yield index


def _read_query_id(spark: SparkSession, checkpoint: str) -> str | None:
    folder = Folder(spark, checkpoint)
    return (
        json.loads(folder.read_text("metadata"))["id"]
        if folder.holds("metadata")
        else None
    )
