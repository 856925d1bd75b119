"""Run small NumPy kernels on Arrow batches, for the numerical steps that SQL cannot express.

Spark does the cleaning, grouping and joining. A kernel receives a batch of self-contained rows,
such as one day's curve or one bond quote per row, and processes them in one vectorized call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import tenorlake


@dataclass(frozen=True)
class RaggedArray:
    """A variable-length array column, stored as flattened values and per-row lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        """Build a ragged array from one array per row."""
        return cls(np.concatenate(rows), np.array([len(row) for row in rows]))

    def rows(self) -> list[np.ndarray]:
        """Split the values into one array per row."""
        return np.split(self.values, np.cumsum(self.lengths)[:-1])

    @property
    def mask(self) -> np.ndarray:
        """Boolean mask of the non-padding cells in :meth:`padded`."""
        return np.arange(self.lengths.max()) < self.lengths[:, None]

    def padded(self) -> np.ndarray:
        """Return a zero-padded matrix with one row per array."""
        mask = self.mask
        matrix = np.zeros(mask.shape)
        matrix[mask] = self.values
        return matrix


Kernel = Callable[..., Sequence[np.ndarray | RaggedArray]]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tenorlake)


def apply_kernel(
    df: DataFrame,
    kernel: Kernel,
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
    rows_per_call: int = 2048,
) -> DataFrame:
    """Apply a NumPy kernel to ``input_cols`` and return the ``keep`` columns, then its outputs.

    The kernel takes one vector or :class:`RaggedArray` per input column, and returns one
    vector, matrix or :class:`RaggedArray` per column in ``output_ddl``. Nulls are converted to
    NaN on input and back on output. A row's result must not depend on other rows in its batch.
    """
    register_pickle_by_value()
    keep, input_cols = list(keep), list(input_cols)
    input_df = df.select(*dict.fromkeys(keep + input_cols))
    schema = StructType(
        [input_df.schema[name] for name in keep] + StructType.fromDDL(output_ddl).fields
    )
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_call):
                chunk = batch.slice(start, rows_per_call)
                with np.errstate(all="ignore"):
                    results = kernel(*(to_numpy(chunk[name]) for name in input_cols))
                columns = [chunk[name] for name in keep] + [
                    to_arrow(r) for r in results
                ]
                yield pa.RecordBatch.from_arrays(columns, column_names)

    return input_df.mapInArrow(process_batches, schema)


def to_numpy(column: pa.Array) -> np.ndarray | RaggedArray:
    """Convert an Arrow column to a NumPy array, or to a :class:`RaggedArray` for list types."""
    if pa.types.is_list(column.type):
        return RaggedArray(to_numpy(column.flatten()), to_numpy(column.value_lengths()))
    return column.to_numpy(zero_copy_only=False)


def to_arrow(result: np.ndarray | RaggedArray) -> pa.Array:
    """Convert a kernel result to an Arrow column; a matrix becomes one array per row."""
    if isinstance(result, RaggedArray):
        offsets = np.concatenate([[0], np.cumsum(result.lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, to_arrow(result.values))
    if result.ndim == 2:
        return to_arrow(
            RaggedArray(result.ravel(), np.full(len(result), result.shape[1]))
        )
    return pa.array(result, from_pandas=True)
