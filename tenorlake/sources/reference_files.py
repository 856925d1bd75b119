"""Manually maintained CSVs: countries, providers, swap conventions, holidays and policy meetings.

Later lines in a file override earlier ones, but Spark's CSV reader does not expose line numbers.
The files are therefore loaded as a table of ``line_id``, ``file_name`` and ``line_text`` and
parsed line by line. Fields map to columns by position, regardless of the header names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorlake.functions.parsing import is_full_match, parse_as
from tenorlake.lake import declared
from tenorlake.operators.latest import greatest_by
from tenorlake.session import concurrently

FILE_NAMES = (
    "countries.csv",
    "sources.csv",
    "swap_conventions.csv",
    "holidays.csv",
    "policy_meetings.csv",
)

_HOLIDAY_COLUMNS = "date date, holiday_name string"
_MEETING_COLUMNS = "meeting_date date, decision_type string, target_rate double, dot_plot_median double"


def read_lines(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a file as a DataFrame of numbered lines."""
    content = spark.read.text(f"{folder}/{file_name}", wholetext=True)
    numbered = content.select(
        F.posexplode(F.split("value", r"\r?\n")).alias("position", "text")
    )
    return numbered.select(
        F.col("position").cast("long").alias("line_id"),
        F.lit(file_name).alias("file_name"),
        F.col("text").alias("line_text"),
    )


def write_files(lines: DataFrame, folder: str, file_names: Sequence[str]) -> None:
    """Write the named files from a table of lines, skipping files that have no lines."""
    requested_lines = lines.filter(F.col("file_name").isin(*file_names))

    def write_file(name: str) -> None:
        file_lines = lines.filter(F.col("file_name") == name).repartition("file_name")
        file_lines.sortWithinPartitions("line_id").select("line_text").write.text(
            f"{folder}/{name}"
        )

    files_to_write = [
        row.file_name
        for row in requested_lines.select("file_name").distinct().collect()
    ]
    concurrently(lines.sparkSession, write_file, files_to_write)


def parse_text_fields(
    lines: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each non-empty line after the header into string columns, keeping ``line_id``.

    Text is not trimmed. Empty and missing fields are null, and extra fields are ignored.
    """
    file_lines = lines.filter(F.col("file_name") == file_name)
    header = file_lines.agg(F.min("line_id").alias("line_id"))
    ddl = ", ".join(f"`{name}` string" for name in columns)
    return (
        file_lines.join(header, "line_id", "anti")
        .filter(F.col("line_text") != "")
        .select(
            "line_id", F.from_csv("line_text", ddl, {"escape": '"'}).alias("fields")
        )
        .select(
            "line_id",
            *[F.nullif(F.col("fields")[c], F.lit("")).alias(c) for c in columns],
        )
    )


def parse_typed_rows(lines: DataFrame, file_name: str, schema: StructType) -> DataFrame:
    """Cast the output of :func:`parse_text_fields` to ``schema``; invalid values become null."""
    typed_columns = [
        parse_as(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return parse_text_fields(lines, file_name, schema.names).select(
        "line_id", *typed_columns
    )


def holidays(lines: DataFrame) -> DataFrame:
    """Return one row per holiday ``date``, with its ``holiday_name``."""
    return _deduplicate_keep_last(
        parse_typed_rows(lines, "holidays.csv", StructType.fromDDL(_HOLIDAY_COLUMNS))
    )


def policy_meetings(lines: DataFrame) -> DataFrame:
    """Return one row per ``meeting_date``, with its decision, target rate and median projection."""
    schema = StructType.fromDDL(_MEETING_COLUMNS)
    return _deduplicate_keep_last(
        parse_typed_rows(lines, "policy_meetings.csv", schema)
    )


def swap_conventions(lines: DataFrame) -> DataFrame:
    """Return one row per swap type, active or not. Settlement lag is null unless 1-3 digits."""
    fields = parse_text_fields(
        lines, "swap_conventions.csv", declared.SWAP_CONVENTIONS.schema.names
    )
    lag = F.when(
        is_full_match("settlement_lag", "[0-9]{1,3}"),
        F.col("settlement_lag").try_cast("int"),
    )
    return _deduplicate_keep_last(fields).withColumn("settlement_lag", lag)


def source_codes(lines: DataFrame) -> DataFrame:
    """Return the ``source_code`` of each listed provider."""
    return parse_text_fields(lines, "sources.csv", ["source_code"]).select(
        "source_code"
    )


def _deduplicate_keep_last(df: DataFrame) -> DataFrame:
    """Deduplicate on the first CSV field, keeping the last line and dropping null keys."""
    _, key, *value_columns = df.columns
    return greatest_by(
        df.filter(F.isnotnull(key)), [key], ["line_id", *value_columns]
    ).drop("line_id")
