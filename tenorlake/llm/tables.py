"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` with all of its columns, as operators pass extra ones through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
