"""Join potentially skewed raw data to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether ``df`` fits in ``max_bytes`` (default: the session's broadcast threshold)."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= (
        max_bytes or df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-resistant inner, left, semi or anti join against a lookup table.

    Measuring the lookup triggers a job, so materialize it first if it is expensive to compute. It
    is broadcast if it fits the session's threshold. Otherwise it is replicated across salt values,
    and each partition of ``df`` is assigned one salt. Salting also adds a plain shuffle to both
    sides, which adaptive query execution needs in order to split a skewed key further.
    Semi and anti joins need only the lookup's keys, so they use a shuffle hash join to avoid a sort.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.lit(list(range(SALT_BUCKETS))))
    )
    salted_df = df.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    join_hint = "shuffle_hash" if how in ("semi", "anti") else "merge"
    return salted_df.join(replicated_df.hint(join_hint), [*keys, "_salt"], how).drop(
        "_salt"
    )


def filter_by_keys(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large history table to ``keys_df``, which should be materialized.

    The min and max of each date and string key are pushed down to the scan as range filters, so a
    small batch reads only the partitions and row groups that it can match.
    """
    range_col_types = {
        name: dtype for name, dtype in keys_df.dtypes if dtype in ("date", "string")
    }
    bound_exprs = [
        F.array(F.min(name), F.max(name)).cast("array<string>")
        for name in range_col_types
    ]
    for name, bounds in zip(
        range_col_types,
        keys_df.agg(*bound_exprs).first() if bound_exprs else (),
        strict=True,
    ):
        lower, upper = (F.lit(bound).cast(range_col_types[name]) for bound in bounds)
        history_df = history_df.filter(F.col(name).between(lower, upper))
    return history_df.join(keys_df, keys_df.columns, "semi").select(*history_df.columns)
