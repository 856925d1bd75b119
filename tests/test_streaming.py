"""Tests that streaming results do not depend on batch size, arrival order, restarts or replays."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tenorlake.lake.store import Lake
from tenorlake.plans.registry import equivalent_sql
from tenorlake.streaming import running
from tenorlake.streaming.landing import CheckpointMismatchError, read_landing_stream
from tests.support import make_input_df, to_sorted_tuples

AGGREGATES = {
    "stream_latest_vintage": running.LATEST_VINTAGES,
    "stream_hourly_resample": running.HOURLY_VOLUME,
    "stream_curve_spread": running.CURVE_SLOPES,
}


def expected_result(data, job_name):
    return data.duck.sql(equivalent_sql()[job_name]).to_arrow_table()


def copy_lake_with_uncommitted_batch(lake, job_name, target_dir):
    """Copy the lake, omitting the last micro-batch from the job's checkpoint commit log."""
    commits_dir = Path(lake.path(f"checkpoints.{job_name}")) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))

    def ignore_last_commit(parent, _):
        return (
            [str(last_batch_id), f".{last_batch_id}.crc"]
            if Path(parent) == commits_dir
            else []
        )

    shutil.copytree(lake.root, target_dir, ignore=ignore_last_commit)
    return Lake(lake.spark, str(target_dir))


def test_rejects_checkpoint_out_of_sync_with_table(spark, lake, tmp_path):
    landing_dir = str(tmp_path / "landing")
    aggregate = running.HOURLY_VOLUME

    def append_and_process_batch(lake_root):
        batch_df = make_input_df(spark, "series_feed", "series_id value", [("S", "1")])
        batch_df.write.mode("append").parquet(landing_dir)
        aggregate.update(
            Lake(spark, str(lake_root)),
            read_landing_stream(spark, landing_dir, batch_df.schema),
        )

    append_and_process_batch(lake.root)
    restored_root = tmp_path / "restored"
    shutil.copytree(
        lake.root, restored_root, ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(CheckpointMismatchError, match="another checkpoint"):
        append_and_process_batch(restored_root)

    append_and_process_batch(lake.root)
    shutil.copytree(lake.path("checkpoints"), restored_root / "checkpoints")
    with pytest.raises(
        StreamingQueryException, match="Batch 2 does not follow batch 0"
    ):
        append_and_process_batch(restored_root)
    assert to_sorted_tuples(
        aggregate.read(Lake(spark, str(restored_root))), "row_count"
    ) == [(1,)]
