"""Table specification: schema, time semantics and physical layout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructField, StructType

from tenorlake.lake.glossary import COLUMN_DESCRIPTIONS
from tenorlake.lake.layout import Layout


@dataclass(frozen=True)
class TableSpec:
    """The declared schema, metadata and layout of a table.

    Attributes:
        layer: Lake layer, such as ``raw`` or ``ref``; ``input`` for landing tables.
        name: Table name within the layer.
        description: What each row represents.
        columns: Column names and types, as Spark DDL.
        grain: Temporal grain, such as ``DAILY``, ``EVENT_BASED`` or ``STATIC``.
        time_column: Primary date column.
        revision_columns: Start and end columns of a revision's validity period, both inclusive.
        partition_column: Logical partition column that queries usually filter on.
        layout: Physical partitioning, clustering and sort order.
    """

    layer: str
    name: str
    description: str
    columns: str
    grain: str = "STATIC"
    time_column: str | None = None
    revision_columns: tuple[str, ...] = ()
    partition_column: str | None = None
    layout: Layout = Layout()

    @property
    def full_name(self) -> str:
        """The name with its layer, such as ``ref.countries``."""
        return f"{self.layer}.{self.name}"

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema, with glossary descriptions as column comments."""
        return StructType(
            [
                StructField(
                    f.name,
                    f.dataType,
                    True,
                    {"comment": COLUMN_DESCRIPTIONS.get(f.name, "")},
                )
                for f in StructType.fromDDL(self.columns)
            ]
        )
