"""Feed definitions that map landed observations to raw tables.

To load another kind of series, declare its table and a :class:`Feed`, and pass that to the loader.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.ingest.landed import DateRange
from tenorlake.lake import declared
from tenorlake.lake.spec import TableSpec


@dataclass(frozen=True)
class Feed:
    """Ingestion configuration for one kind of series.

    Attributes:
        name: The ``feed`` value in the catalog.
        table: The target raw table.
        labels: Catalog columns copied onto every row.
        transform: Adds table-specific columns to parsed and labelled rows.
        resume_by: High-water mark keys. An update loads dates after each key's latest stored date.
        keeps_missing: Whether observations with a null value are stored.
    """

    name: str
    table: TableSpec
    labels: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    resume_by: tuple[str, ...] = ("series_id",)
    keeps_missing: bool = False

    @property
    def is_revised(self) -> bool:
        """Whether past observations can be revised. If so, an update loads every new release."""
        return bool(self.table.revision_columns)

    @property
    def key(self) -> list[str]:
        """The key columns that identify a record in the target table."""
        return ["series_id", self.table.time_column, *self.table.revision_columns[:1]]

    def is_corrupt(self) -> Column:
        """Return true for parsed rows that invalidate their entire series."""
        return (
            F.col("bad_date") | F.col("bad_release")
            if self.is_revised
            else F.col("bad_date")
        )

    def is_fetched(self, days: DateRange, date_column: str = "date") -> Column:
        """Return true for rows observed in the range and, in revised feeds, released by its end."""
        in_range = days.holds(date_column)
        return (
            in_range & (F.col("realtime_start") <= days.end)
            if self.is_revised
            else in_range
        )

    def is_valid(self, days: DateRange) -> Column:
        """Return true for fetched rows, excluding null values unless ``keeps_missing`` is set."""
        is_fetched = self.is_fetched(days)
        return is_fetched if self.keeps_missing else is_fetched & F.isnotnull("value")


MARKET = Feed(
    "MARKET", declared.MARKET_DATA, ("indicator", "asset_class", "maturity", "source")
)
CURVE = Feed(
    "CURVE",
    declared.TREASURY_YIELDS,
    ("tenor", "indicator", "curve_type", "source"),
    transform=lambda df: df.withColumn("yield", F.col("value") / 100),
    resume_by=("curve_type", "tenor"),
    keeps_missing=True,
)
ECONOMIC = Feed(
    "ECONOMIC",
    declared.ECONOMIC_INDICATORS,
    ("category", "subcategory", "indicator", "unit", "source", "frequency"),
    transform=lambda df: df.withColumn("observation_date", F.col("date")),
)
FEEDS = (MARKET, CURVE, ECONOMIC)


def select_feeds(selection: str) -> list[Feed]:
    """Resolve comma-separated feed or table names, or ``all``, ignoring case and outer spaces."""
    requested = {name.strip().lower() for name in selection.split(",")} - {""}
    aliases = {feed: {"all", feed.name.lower(), feed.table.name} for feed in FEEDS}
    if not requested or requested.difference(*aliases.values()):
        raise ValueError(
            f"Unknown feeds {selection!r}; choose from {[f.name for f in FEEDS]} or all."
        )
    return [feed for feed in FEEDS if requested & aliases[feed]]
