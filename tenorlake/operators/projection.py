"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the expression into each comparison, so a
    date would be re-parsed for its null check and for both bounds of a range. Filters on generator
    output cannot be pushed down, while filters on other columns still reach the scan.
    """
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    exploded_df = df.withColumn("_computed", F.explode(F.array(computed_struct)))
    return exploded_df.withColumns({n: F.col("_computed")[n] for n in columns}).drop(
        "_computed"
    )
