"""High-water marks for incremental loads: the date after which each series resumes.

An update commits its marks together with its rows, so the next update avoids a table scan. Marks
are recomputed from the table only if another write has modified it in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.values import all_not_null
from tenorlake.ingest.feeds import Feed
from tenorlake.lake.table import SidecarBuilders, Table
from tenorlake.session import materialize


def get_high_water_marks(
    df: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the latest date per key as ``resume_after``, regardless of the value on that date."""
    return df.groupBy(*keys).agg(F.max(date_column).alias("resume_after"))


def is_after_high_water_mark() -> Column:
    """Return true for rows dated after their series' high-water mark, or whose series has none."""
    return F.isnull("resume_after") | (F.col("date") > F.col("resume_after"))


class HighWaterMarks:
    """Tracks a feed's high-water marks in its target table for a single write.

    A series with a null ``resume_by`` label matches no stored history. To avoid appending
    duplicates on every run, it falls back to a mark tracked by ``series_id`` in earlier loads.
    """

    def __init__(self, table: Table, feed: Feed) -> None:
        self._table, self._feed = table, feed
        self._by_labels = f"{feed.name} marks"
        self._by_own_id = f"{feed.name} unlabelled marks"
        self._resumed_from: DataFrame | None = None
        self._version = table.version()

    def attach(self, series: DataFrame) -> DataFrame:
        """Add the ``resume_after`` column to a DataFrame of labelled series."""
        keys = list(self._feed.resume_by)
        marks = self._table.note(self._by_labels, current_only=True)
        if marks is None:
            marks = materialize(self._advanced(None, self._table.read(), keys), "marks")
        self._resumed_from = marks
        with_marks = series.join(marks, keys, "left")
        fallback_marks = self._table.note(self._by_own_id)
        if fallback_marks is None:
            return with_marks
        resume_after = F.when(all_not_null(*keys), F.col("resume_after")).otherwise(
            F.col("own_mark")
        )
        joined = with_marks.join(
            fallback_marks.toDF("series_id", "own_mark"), "series_id", "left"
        )
        return joined.withColumn("resume_after", resume_after).drop("own_mark")

    def notes(self) -> SidecarBuilders:
        """Return sidecar builders for the updated marks, to be committed with the write."""
        keys, sidecars = self._feed.resume_by, {}
        # Another feed in the same run may have written to the table since the marks were read.
        if self._resumed_from is not None and self._table.version() == self._version:
            sidecars[self._by_labels] = lambda added: self._advanced(
                self._resumed_from, added, keys
            )
        if keys != ("series_id",):
            fallback_marks = self._table.note(self._by_own_id)
            sidecars[self._by_own_id] = lambda added: self._advanced(
                fallback_marks, added.filter(~all_not_null(*keys)), ["series_id"]
            )
        return sidecars

    def _advanced(
        self, marks: DataFrame | None, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        dates = df.select(
            *keys, F.col(self._feed.table.time_column).alias("resume_after")
        )
        return get_high_water_marks(
            dates if marks is None else dates.union(marks), keys, "resume_after"
        )
