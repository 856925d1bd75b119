"""Conform DataFrames to a target schema by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tenorlake.functions.parsing import parse_as
from tenorlake.functions.periods import timestamp_ntz_literal
from tenorlake.operators.checks import split_by_failures


@dataclass(frozen=True)
class ConformResult:
    """Result of conforming an external table to a target schema.

    Attributes:
        accepted: Rows in which every value was cast successfully, in the target schema.
        rejected: The remaining rows with their raw values, and the failed columns in ``reasons``.
        undeclared: Input columns that are not in the schema. They are dropped from both outputs.
        absent: Schema columns missing from the input. They are null in ``accepted``.
    """

    accepted: DataFrame
    rejected: DataFrame
    undeclared: list[str]
    absent: list[str]


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast trusted data to ``schema``. Missing columns are null; extra ones raise."""
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols:
        raise ValueError(
            f"Columns {extra_cols} are not among the declared {schema.names}."
        )
    return df.to(schema.toNullable())


def conform_to_schema(df: DataFrame, schema: StructType) -> ConformResult:
    """Cast untrusted data to ``schema``, rejecting rows where a non-null value fails to cast."""
    source_types = {field.name: field.dataType for field in df.schema}
    extra_cols = [name for name in source_types if name not in schema.names]
    cast_exprs = {
        field.name: (
            parse_as(field.name, field.dataType)
            if isinstance(source_types[field.name], StringType)
            else F.col(field.name).try_cast(field.dataType)
        )
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    cast_failures = {
        name: F.isnotnull(name) & expr.isNull() for name, expr in cast_exprs.items()
    }
    accepted_df, rejected_df = split_by_failures(df.drop(*extra_cols), cast_failures)
    return ConformResult(
        accepted=align_to_schema(accepted_df.withColumns(cast_exprs), schema),
        rejected=rejected_df,
        undeclared=extra_cols,
        absent=[name for name in schema.names if name not in source_types],
    )


def with_audit_columns(
    df: DataFrame, loaded_at: datetime | None = None, **labels: str
) -> DataFrame:
    """Add ``_loaded_at`` (default: now) and literal columns such as ``source`` or ``country``."""
    literal_cols = {name: F.lit(value) for name, value in labels.items()}
    return df.withColumns(
        {
            "_loaded_at": timestamp_ntz_literal(loaded_at or datetime.now()),
            **literal_cols,
        }
    )


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_labelled(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named batches, prepending a ``label_col`` column that holds the batch name."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in batches.items()
    )
