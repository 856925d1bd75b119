"""Access to lake tables, stored under ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenorlake.lake.files import Folder
from tenorlake.lake.layout import Layout
from tenorlake.lake.spec import TableSpec
from tenorlake.lake.table import Table
from tenorlake.operators.conform import align_to_schema
from tenorlake.session import new_scratch_path

UNORDERED_LAYOUT = Layout()


class Lake:
    """Opens and writes tables by names such as ``raw.us_market_data``.

    The layers are ``raw`` (as loaded), ``ref`` (reference data), ``marts`` (cleaned facts),
    ``analytics`` (derived measures and models), ``meta`` (dictionaries) and ``ops`` (run reports
    and rejected rows). Without a ``root``, a new lake is made in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of a table or artifact."""
        return f"{self.root}/{name.replace('.', '/')}"

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same URI as the lake root."""
        return (
            Folder(self.spark, path).address()
            == Folder(self.spark, self.root).address()
        )

    def names(self) -> list[str]:
        """List the qualified names of all tables in the lake."""
        layers = Folder(self.spark, self.root).names()
        candidates = (
            f"{layer}.{entry}"
            for layer in layers
            for entry in Folder(self.spark, self.path(layer)).names()
        )
        return [name for name in candidates if self.table(name).exists()]

    def table(self, name: str) -> Table:
        """Return a handle to the table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.table(name).read()

    def ensure(
        self, name: str, schema: StructType, layout: Layout = UNORDERED_LAYOUT
    ) -> Table:
        """Return the table, creating an empty one if it does not exist."""
        table = self.table(name)
        if not table.exists():
            table.create(schema, layout)
        return table

    def declared(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec`` and add any missing columns to its schema."""
        table = self.ensure(spec.full_name, spec.schema, spec.layout)
        table.add_columns(spec.schema)
        return table

    def store(
        self, name: str, df: DataFrame, layout: Layout = UNORDERED_LAYOUT
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self.table(name).replace(df, layout)

    def store_declared(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table for ``spec``, filling columns missing from ``df`` with nulls."""
        return self.store(spec.full_name, align_to_schema(df, spec.schema), spec.layout)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        layout: Layout = UNORDERED_LAYOUT,
    ) -> DataFrame:
        """Upsert ``df`` on ``keys`` and return the upserted rows read back from storage."""
        return self.ensure(name, df.schema, layout).merge(df, on=keys).added
