"""Choose the number of partitions for a sort based on row count.

Spark sizes tasks by compressed bytes. Daily series compress to a few bytes per row, so a
default-sized partition can expand to gigabytes in memory. Spark does not coalesce an explicit
partition count passed to ``repartition``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Below this row count, a separate task is not worth the overhead even if cores are idle.
_SMALL_WORKLOAD_ROWS = 20_000
# Skew detection uses a fixed number of hash buckets, regardless of key cardinality.
_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class Workload:
    """The maximum row count of a step and the number of cores available to it.

    Attributes:
        by: The grouping columns checked for skew, if any.
        busy: The skewed hash buckets, which hold far more rows than the others.
    """

    rows: int
    cores: int
    by: Sequence[str] = ()
    busy: Sequence[int] = ()

    @classmethod
    def of(cls, *dfs: DataFrame) -> Workload:
        """Create a workload by counting the rows in ``dfs``. Materialize expensive inputs first."""
        row_count = reduce(DataFrame.union, (df.select() for df in dfs)).count()
        return cls.known(dfs[0].sparkSession, row_count)

    @classmethod
    def grouped(cls, *dfs: DataFrame, by: Sequence[str]) -> Workload:
        """Count the rows in ``dfs`` and detect skewed groups in the same pass.

        A bucket is skewed if it exceeds the mean by 10% of ``ROWS_PER_TASK`` or 5% of all rows.
        """
        buckets_df = reduce(DataFrame.union, (df.select(_bucket(by)) for df in dfs))
        bucket_sizes = dict(buckets_df.groupBy("_bucket").count().collect())
        workload = cls.known(dfs[0].sparkSession, sum(bucket_sizes.values()))
        skew_threshold = workload.rows / _HASH_BUCKETS + min(
            ROWS_PER_TASK / 10, workload.rows / 20
        )
        return replace(
            workload,
            by=by,
            busy=[
                bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
            ],
        )

    @classmethod
    def known(cls, spark: SparkSession, rows: int) -> Workload:
        """Create a workload from a known row count."""
        return cls(rows, spark.sparkContext.defaultParallelism)

    def plus(self, rows: int) -> Workload:
        """Return a copy with ``rows`` added to the row count."""
        return replace(self, rows=self.rows + rows)

    def may_be_busy(self) -> Column:
        """Return a predicate matching rows in skewed buckets, or all rows if skew is unmeasured."""
        return _bucket(self.by).isin(*self.busy) if self.by else F.lit(True)

    def tasks(self, row_multiplier: int = 1) -> int:
        """Return a task count that respects ``ROWS_PER_TASK``, scaling rows by ``row_multiplier``."""
        total_rows = self.rows * row_multiplier
        return max(
            math.ceil(total_rows / ROWS_PER_TASK),
            min(self.cores, total_rows // _SMALL_WORKLOAD_ROWS),
            2,
        )


def _bucket(by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*by), F.lit(_HASH_BUCKETS)).alias("_bucket")
