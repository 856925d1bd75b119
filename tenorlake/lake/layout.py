"""Physical table layout: partitioning, clustering and sort order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.parsing import is_full_match
from tenorlake.functions.periods import date_literal
from tenorlake.operators.sizing import Workload

PERIOD_COLUMN = "_period"
_MONTH_COLUMN = "month"
# Spark reads an empty partition value back as null, and some file systems reject non-ASCII
# names. Such values are percent-encoded and given this prefix so that they round-trip.
_ENCODED_PREFIX = "~"
_SAFE_PARTITION_VALUE_PATTERN = "(?!~|__)[ -~]++"


@dataclass(frozen=True)
class Layout:
    """The partitioning, clustering and sort order of a table.

    Attributes:
        folder_by: Low-cardinality string partition column, written as ``column=value`` directories.
            Use ``cluster_by`` when cardinality grows with the data, as with curve names.
        cluster_by: Columns used to co-locate rows in the same files. Spark splits clusters that
            are too large for one task. Leave empty to avoid the shuffle when the input is
            already grouped.
        sort_by: Sort order within each file, enabling row group skipping via Parquet statistics.
        month_of: Date column for monthly partitioning, used instead of ``folder_by``. Daily
            partitions would produce small files. Exposed to readers as a ``month`` column.
        period_of: Date column, used instead of ``month_of``, that splits each ``folder_by``
            partition into hidden subpartitions of ``period_months``, so updates rewrite only the
            affected periods.
    """

    folder_by: str | None = None
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    month_of: str | None = None
    period_of: str | None = None
    period_months: int = 12

    @property
    def added_columns(self) -> list[str]:
        """The derived partition column, if any, stored only in directory names."""
        return (
            [_MONTH_COLUMN]
            if self.month_of
            else [PERIOD_COLUMN] if self.period_of else []
        )

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        return (
            [self.folder_by, *self.added_columns]
            if self.folder_by
            else self.added_columns
        )

    def folder_key(self) -> Column:
        """Return a string key that uniquely identifies each row's partition."""
        parts = (
            F.concat(F.lit(f"{name}="), name) for name in reversed(self.folder_columns)
        )
        return F.concat_ws(",", *parts)

    def with_added_columns(self, df: DataFrame) -> DataFrame:
        """Derive :attr:`added_columns` if the source date column is present."""
        date_col = self.month_of or self.period_of
        if date_col not in df.columns:
            return df
        return df.withColumn(self.added_columns[0], self._first_month(F.col(date_col)))

    def during(self, start_date: date, end_date: date) -> Column:
        """Return a predicate that prunes partitions outside the inclusive date range."""
        bounds = (
            self._first_month(date_literal(day)) for day in (start_date, end_date)
        )
        return (
            F.col(self.added_columns[0]).between(*bounds)
            if self.added_columns
            else F.lit(True)
        )

    def write(self, df: DataFrame, path: str, workload: Workload | None = None) -> None:
        """Write ``df`` as Snappy-compressed Parquet to a path that must not already exist.

        For bulk writes, pass ``workload`` to bound the number of rows each task sorts. Range
        partitioning samples the input first, so this is best for data read directly from files.
        """
        df = self.with_added_columns(df)
        if self.folder_by:
            df = df.withColumn(
                self.folder_by, _encode_partition_value(F.col(self.folder_by))
            )
        if workload:
            df = self._in_ranges(df, workload.tasks())
        elif self.cluster_by:
            df = df.hint("rebalance", *self.cluster_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.folder_columns, *self.sort_by)
        df.write.parquet(path, partitionBy=self.folder_columns, compression="snappy")

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode partition values. Filters on the decoded column still prune partitions."""
        if not self.folder_by:
            return df
        value = F.col(self.folder_by)
        decoded = F.url_decode(F.substr(value, F.lit(len(_ENCODED_PREFIX) + 1)))
        return df.withColumn(
            self.folder_by,
            F.when(value.startswith(_ENCODED_PREFIX), decoded).otherwise(value),
        )

    def _in_ranges(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Range-partition in storage order, breaking ties by input partition ID and row hash."""
        sort_keys = dict.fromkeys(
            [*self.folder_columns, *self.cluster_by, *self.sort_by]
        )
        tiebreakers = {
            "_split": F.spark_partition_id(),
            "_content": F.hash(*df.columns),
        }
        return (
            df.withColumns(tiebreakers)
            .repartitionByRange(num_partitions, *sort_keys, *tiebreakers)
            .drop(*tiebreakers)
        )

    def _first_month(self, date_col: Column) -> Column:
        start = (
            date_col
            if self.month_of
            else F.add_months(date_col, (1 - F.month(date_col)) % self.period_months)
        )
        return F.substring(start.cast("string"), 1, 7)


def _encode_partition_value(value: Column) -> Column:
    encoded = F.concat(F.lit(_ENCODED_PREFIX), F.url_encode(value))
    return F.when(is_full_match(value, _SAFE_PARTITION_VALUE_PATTERN), value).otherwise(
        encoded
    )
