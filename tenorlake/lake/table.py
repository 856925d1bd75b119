"""Parquet tables with atomic commits.

Plain Parquet has no transactions: an overwrite deletes before it writes, and a partial append
would advance a series' latest date past rows that were never written. Each change is therefore
written to a new batch directory and becomes visible only once a small version file references it.
A failed job leaves the table unchanged, concurrent readers keep a consistent snapshot, and files
are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenorlake.functions.values import ColumnOrName
from tenorlake.lake.files import Folder
from tenorlake.lake.layout import PERIOD_COLUMN, Layout
from tenorlake.operators.conform import align_to_schema
from tenorlake.operators.lookup import lookup_join, filter_by_keys
from tenorlake.operators.profile import count_and_date_range
from tenorlake.operators.sizing import Workload
from tenorlake.session import aggregate_pushdown_session, materialize

# Checkpoint state of each job that writes to a table, as JSON-serializable values.
Progress = Mapping[str, Any]
# Functions that build small sidecar tables from a commit's new rows, saved in the same commit.
SidecarBuilders = Mapping[str, Callable[[DataFrame], DataFrame]]

_BATCH_COLUMN = "_batch"
_SIDECAR_PREFIX = "note-"
_PARTITION_COLUMN = "_folder"


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for one snapshot of a table.

    Attributes:
        rewritten: Maps each partition rewritten by a merge to the last version that rewrote it.
            Its rows in older batches are ignored. Size is bounded by the labels and periods.
        only_appends_after: The latest version that was not append-only.
        notes: The directory and schema of each sidecar table, and whether it is up to date.
    """

    number: int
    schema: StructType
    layout: Layout
    batches: Sequence[str] = ()
    adopted: Sequence[str] = ()
    rewritten: Mapping[str, int] = field(default_factory=dict)
    only_appends_after: int = 0
    progress: Progress = field(default_factory=dict)
    notes: Mapping[str, dict] = field(default_factory=dict)

    def to_json(self) -> str:
        payload = {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }
        return json.dumps(payload)

    @classmethod
    def from_json(cls, text: str) -> _TableVersion:
        payload = json.loads(text)
        schema = StructType.fromJson(payload.pop("schema"))
        layout = Layout(**payload.pop("layout"))
        return cls(schema=schema, layout=layout, **payload)

    def restructured(self, **changes: Any) -> _TableVersion:
        """Return a copy with ``changes`` applied, marking the next commit as not append-only."""
        return replace(self, only_appends_after=self.number + 1, **changes)


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: the added rows, the retained rows and the keys of replaced rows."""

    added: DataFrame
    kept: DataFrame
    replaced_keys: DataFrame

    def with_actions(self, action_col: str) -> DataFrame:
        """Return all rows labelled REPLACED, INSERTED or KEPT. Only added rows are joined."""
        replaced_df = self.replaced_keys.distinct().withColumn(
            action_col, F.lit("REPLACED")
        )
        added_df = self.added.join(replaced_df, self.replaced_keys.columns, "left")
        retained_df = self.kept.withColumn(action_col, F.lit("KEPT"))
        return retained_df.unionByName(added_df.fillna({action_col: "INSERTED"}))


class Table:
    """A versioned lake table. DataFrames returned by write methods are read back from storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist."""
        file_names = self._versions.names()
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def layout(self) -> Layout:
        """Return the table's storage layout."""
        return self._current().layout

    def read(self) -> DataFrame:
        """Read the current snapshot in schema column order. Later commits do not affect it."""
        return self._scan(self._current()).drop(PERIOD_COLUMN)

    def count(self) -> int:
        """Return the row count from the Parquet footers."""
        return self._footers(self._current()).count()

    def extent(self, date_col: ColumnOrName) -> DataFrame:
        """Return a single row with ``row_count``, ``first_date`` and ``last_date``.

        If the period partition is derived from ``date_col``, only Parquet footers are read.
        """
        snapshot = self._current()
        if not isinstance(date_col, str) or date_col != snapshot.layout.period_of:
            return self.read().agg(*count_and_date_range(date_col))
        df = self._footers(snapshot)
        # Files in the null partition have no min/max statistics for the date column.
        dated_stats = df.filter(F.isnotnull(PERIOD_COLUMN)).agg(
            *count_and_date_range(date_col)
        )
        undated_stats = df.filter(F.isnull(PERIOD_COLUMN)).agg(
            F.count("*").alias("row_count")
        )
        stats = dated_stats.unionByName(undated_stats, allowMissingColumns=True).agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        return self.spark.createDataFrame(stats.toArrow())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the materialized ``keys_df``, pruning other period partitions."""
        snapshot = self._current()
        lookup_df = snapshot.layout.with_added_columns(keys_df)
        return filter_by_keys(self._scan(snapshot), lookup_df).drop(PERIOD_COLUMN)

    def written_since(self, version: int) -> DataFrame:
        """Return rows written after ``version``, including unchanged rows that were rewritten."""
        old_batches = set(self._load(version).batches)
        snapshot = self._current()
        new_batches = [batch for batch in snapshot.batches if batch not in old_batches]
        return self._scan(replace(snapshot, batches=new_batches, adopted=())).drop(
            PERIOD_COLUMN
        )

    def only_grew_since(self, version: int) -> bool:
        """Return whether every commit after ``version`` was append-only."""
        snapshot = self._current()
        return snapshot.only_appends_after <= version <= snapshot.number

    def create(
        self, schema: StructType, layout: Layout, adopt: Sequence[str] = ()
    ) -> None:
        """Create or reset the table, registering any Parquet paths in ``adopt`` without copying."""
        paths = [Folder(self.spark, path).address() for path in adopt]
        self._publish(
            _TableVersion(self.version(), schema, layout).restructured(adopted=paths)
        )

    def add_columns(self, schema: StructType) -> None:
        """Add any columns of ``schema`` missing from the table. They are null in existing rows."""
        snapshot = self._current()
        if missing := [
            column for column in schema if column.name not in snapshot.schema.names
        ]:
            self._publish(
                replace(snapshot, schema=StructType(snapshot.schema.fields + missing))
            )

    def replace(self, rows: DataFrame, layout: Layout) -> DataFrame:
        """Overwrite the table with ``rows``, creating it if it does not exist."""
        snapshot, added_df = self._add(
            rows, _TableVersion(self.version(), rows.schema, layout)
        )
        self._publish(snapshot.restructured())
        return added_df

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        notes: SidecarBuilders | None = None,
        bulk: bool = False,
    ) -> DataFrame:
        """Append rows by column name, committing checkpoints and sidecars atomically with them.

        Duplicates are kept. Use ``bulk`` for large inputs read directly from files; see
        :meth:`Layout.write`.
        """
        workload = Workload.of(rows) if bulk else None
        snapshot, added_df = self._add(rows, self._current(), progress, notes, workload)
        self._publish(snapshot)
        return added_df

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str] = (),
        within: Column | None = None,
        progress: Progress | None = None,
        notes: SidecarBuilders | None = None,
        bulk: bool = False,
    ) -> MergeResult:
        """Merge ``rows`` into the table, replacing matching rows.

        An existing row is removed if it satisfies ``within`` and matches a new row on the ``on``
        columns. Pass only ``on`` to upsert, or only ``within`` to overwrite a partition or range.
        Only affected partitions are rewritten. Use ``bulk`` when each key matches many rows: the
        remaining rows in those partitions are then found without a sort and written in bulk.
        """
        base, on = self._current(), list(on)
        snapshot, added_df = self._add(rows, base, progress, notes)
        target_df = self._scan(base)
        partition_key = base.layout.folder_key()
        in_scope = F.lit(True) if within is None else within
        matched_df = target_df.filter(in_scope)
        replaced_keys_df = matched_df.select(*on)
        partitions = []
        if base.batches or base.adopted:
            if on:
                source_keys_df = materialize(
                    added_df.select(*on).distinct(), "merge-keys"
                )
                if bulk:
                    lookup_cols = dict.fromkeys([*on, *base.layout.folder_columns])
                    matched_df = matched_df.select(*lookup_cols).distinct()
                matched_df = filter_by_keys(
                    matched_df, base.layout.with_added_columns(source_keys_df)
                )
            matched_keys_df = materialize(
                matched_df.select(
                    *on, partition_key.alias(_PARTITION_COLUMN)
                ).distinct(),
                "replaced",
            )
            replaced_keys_df = matched_keys_df.select(*on)
            partitions = matched_keys_df.agg(F.collect_set(_PARTITION_COLUMN)).first()[
                0
            ]

        added_batch = snapshot.batches[-1]
        if partitions:
            affected_df = target_df.filter(partition_key.isin(partitions))
            retained_df = affected_df.filter(~in_scope.eqNullSafe(True))
            if on:
                candidates_df = affected_df.filter(in_scope)
                unmatched_df = (
                    lookup_join(candidates_df, source_keys_df, on, "anti")
                    if bulk
                    else candidates_df.join(replaced_keys_df, on, "anti")
                )
                retained_df = retained_df.unionByName(unmatched_df)
            workload = None
            if bulk:
                max_rows = (
                    self._footers(base).filter(partition_key.isin(partitions)).count()
                )
                workload = Workload.known(self.spark, max_rows)
            if not base.layout.folder_columns:
                # An unpartitioned table is fully rewritten, so no older files need to be read.
                snapshot = replace(snapshot, batches=[added_batch], adopted=())
            snapshot = snapshot.restructured(
                batches=[
                    *snapshot.batches,
                    self._write(retained_df, snapshot, workload),
                ],
                rewritten={
                    **snapshot.rewritten,
                    **dict.fromkeys(partitions, snapshot.number + 1),
                },
            )
        self._publish(snapshot)
        retained_snapshot = replace(
            snapshot, batches=[name for name in snapshot.batches if name != added_batch]
        )
        return MergeResult(
            added_df,
            self._scan(retained_snapshot).drop(PERIOD_COLUMN),
            replaced_keys_df,
        )

    def compact(self) -> None:
        """Compact the small batches left by appends and merges into a single batch."""
        snapshot = self._current()
        batch = self._write(self._scan(snapshot), snapshot)
        self._publish(snapshot.restructured(batches=[batch], adopted=(), rewritten={}))

    def progress(self, job: str) -> Any:
        """Return the last checkpoint committed by ``job``, or None."""
        return self._current().progress.get(job)

    def note(self, name: str, current_only: bool = False) -> DataFrame | None:
        """Read a sidecar table. Return None if it is missing, or stale with ``current_only``."""
        sidecar = self._current().notes.get(name)
        if sidecar is None or (current_only and not sidecar["is_current"]):
            return None
        reader = self.spark.read.schema(StructType.fromJson(sidecar["schema"]))
        return reader.parquet(f"{self.path}/{sidecar['folder']}")

    def unused_folders(self) -> list[str]:
        """List directories the table no longer references, for the storage retention policy."""
        snapshot = self._current()
        names = Folder(self.spark, self.path).names()
        referenced = {
            *snapshot.batches,
            *(sidecar["folder"] for sidecar in snapshot.notes.values()),
        }
        managed = (
            name
            for name in names
            if name.startswith((f"{_BATCH_COLUMN}=", _SIDECAR_PREFIX))
        )
        return [f"{self.path}/{name}" for name in managed if name not in referenced]

    def _add(
        self,
        rows: DataFrame,
        snapshot: _TableVersion,
        progress: Progress | None = None,
        notes: SidecarBuilders | None = None,
        bulk: Workload | None = None,
    ) -> tuple[_TableVersion, DataFrame]:
        """Stage rows and their sidecars. Return the uncommitted snapshot and the written rows."""
        batch = self._write(rows, snapshot, bulk)
        batch_snapshot = replace(snapshot, batches=[batch], adopted=(), rewritten={})
        added_df = self._scan(batch_snapshot).drop(PERIOD_COLUMN)
        sidecars = {
            name: {**meta, "is_current": False} for name, meta in snapshot.notes.items()
        }
        for name, build_sidecar in (notes or {}).items():
            sidecar_df = build_sidecar(added_df)
            folder = f"{_SIDECAR_PREFIX}{_generate_version_name(snapshot)}"
            sidecar_df.write.parquet(f"{self.path}/{folder}")
            sidecars[name] = {
                "folder": folder,
                "schema": sidecar_df.schema.jsonValue(),
                "is_current": True,
            }
        changes = {
            "notes": sidecars,
            "progress": {**snapshot.progress, **(progress or {})},
        }
        return (
            replace(snapshot, batches=[*snapshot.batches, batch], **changes),
            added_df,
        )

    def _write(
        self, rows: DataFrame, snapshot: _TableVersion, bulk: Workload | None = None
    ) -> str:
        batch = f"{_BATCH_COLUMN}={_generate_version_name(snapshot)}"
        aligned_df = align_to_schema(
            rows.drop(*snapshot.layout.added_columns), snapshot.schema
        )
        snapshot.layout.write(aligned_df, f"{self.path}/{batch}", bulk)
        return batch

    def _scan(self, snapshot: _TableVersion) -> DataFrame:
        """Scan a snapshot, pruning superseded partitions before any data is read."""
        layout = snapshot.layout
        rewritten = snapshot.rewritten
        derived_fields = [
            StructField(name, StringType()) for name in layout.added_columns
        ]
        schema = StructType(snapshot.schema.fields + derived_fields)
        dfs = []
        for path in snapshot.adopted:
            df = layout.with_added_columns(
                self.spark.read.schema(snapshot.schema).parquet(path)
            )
            dfs.append(
                df.filter(~layout.folder_key().isin(*rewritten)) if rewritten else df
            )
        if snapshot.batches:
            batch_paths = [f"{self.path}/{batch}" for batch in snapshot.batches]
            batch_schema = StructType(
                [*schema, StructField(_BATCH_COLUMN, StringType())]
            )
            reader = self.spark.read.schema(batch_schema).option("basePath", self.path)
            df = layout.restore(reader.parquet(*batch_paths))
            if rewritten:
                min_versions = F.from_json(
                    F.lit(json.dumps(rewritten)), "map<string, int>"
                )
                batch_version = F.regexp_extract(_BATCH_COLUMN, r"v(\d+)", 1).cast(
                    "int"
                )
                df = df.filter(
                    batch_version >= F.zeroifnull(min_versions[layout.folder_key()])
                )
            dfs.append(df)
        if not dfs:
            return align_to_schema(self.spark.range(0).select(), schema).limit(0)
        return reduce(
            DataFrame.union, (part_df.select(*schema.names) for part_df in dfs)
        )

    def _footers(self, snapshot: _TableVersion) -> DataFrame:
        """Scan a snapshot in an :func:`aggregate_pushdown_session`, for footer-only aggregates."""
        return Table(aggregate_pushdown_session(self.spark), self.path)._scan(snapshot)

    def _current(self) -> _TableVersion:
        return self._load(self.version())

    def _load(self, version: int) -> _TableVersion:
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return _TableVersion.from_json(self._versions.read_text(f"{version:010d}.json"))

    def _publish(self, staged: _TableVersion) -> None:
        snapshot = replace(staged, number=staged.number + 1)
        self._versions.create_text(f"{snapshot.number:010d}.json", snapshot.to_json())


def _generate_version_name(snapshot: _TableVersion) -> str:
    return f"v{snapshot.number + 1}-{uuid.uuid4().hex[:12]}"
