"""Time-ordered CSV export, with options that let every value round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.operators.filters import Filter, apply_filters

# RFC 4180 quoting. Spark's defaults escape with backslashes, trim spaces and drop microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail if the header does not match the schema, rather than silently misaligning columns.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false"}
_WRITE_OPTIONS = {**CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def export_csv(
    df: DataFrame,
    folder: str,
    time_column: str,
    *,
    filters: Sequence[Filter] = (),
    columns: Sequence[str] | None = None,
    hide_incomplete: bool = False,
) -> DataFrame:
    """Filter ``df``, write it to a new folder in ascending ``time_column`` order, and read it back.

    File name order matches the sort order. Ties are broken by input partition ID, so a date with
    very many rows can span several files.
    """
    if columns and time_column not in columns:
        columns = [time_column, *columns]
    filtered = apply_filters(df, filters, columns, hide_incomplete)
    filtered.orderBy(time_column, F.spark_partition_id()).write.options(
        **_WRITE_OPTIONS
    ).csv(folder)
    reader = df.sparkSession.read.schema(filtered.schema)
    return reader.options(**CSV_READ_OPTIONS, lineSep="\n").csv(folder)
