"""Null and NaN handling. Spark treats NaN as a number; the lake treats it as missing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning a true literal if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(column) < math.inf


def is_positive(column: ColumnOrName) -> Column:
    """Return true for finite values greater than zero, as required of a valid price."""
    column = as_column(column)
    return (column > 0) & (column < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), as_column(column))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(name) for name in float_columns})
