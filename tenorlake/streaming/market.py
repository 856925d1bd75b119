"""Streaming ingestion of market fetches, using the same rules as the batch update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorlake.ingest.catalog import get_series_labels
from tenorlake.ingest.feeds import MARKET
from tenorlake.ingest.landed import DateRange, parse_landed
from tenorlake.ingest.loader import get_table_columns
from tenorlake.ingest.marks import HighWaterMarks, is_after_high_water_mark
from tenorlake.lake.store import Lake
from tenorlake.lake.table import Progress, Table
from tenorlake.operators.lookup import lookup_join
from tenorlake.session import materialize
from tenorlake.streaming.landing import process_available

JOB_NAME = "market_fetches"
SKIPPED_FETCHES_TABLE = "ops.skipped_fetches"

_FETCH_KEYS = ["series_id", "fetched_at"]
_SKIPPED_COLUMNS = "series_id string, fetched_at timestamp_ntz, corrupt_rows bigint"


def load_market_fetches(
    lake: Lake,
    fetches: DataFrame,
    catalog: DataFrame,
    date_range: DateRange | None = None,
) -> None:
    """Append each fetch's new dates to its series, using the fetch time as ``_loaded_at``.

    ``fetches`` is a stream of the landed feed in ``fetched_at`` order, in which a fetch is never
    split across micro-batches. A fetch with an invalid date is skipped and recorded in
    ``ops.skipped_fetches``. The result does not depend on how fetches are batched.
    """
    date_range = date_range or DateRange()
    labels = get_series_labels(catalog, MARKET.name, MARKET.labels)
    skipped_table = lake.ensure(
        SKIPPED_FETCHES_TABLE, StructType.fromDDL(_SKIPPED_COLUMNS)
    )
    lake.declared(MARKET.table)

    def write_batch(batch: DataFrame, table: Table, progress: Progress) -> None:
        high_water_marks = HighWaterMarks(table, MARKET)
        series_lookup = materialize(high_water_marks.attach(labels), "roster")
        parsed = parse_landed(batch)
        skipped = skipped_table.merge(
            _find_corrupt_fetches(parsed, series_lookup), on=_FETCH_KEYS
        ).added
        valid = parsed.filter(MARKET.is_valid(date_range)).join(
            skipped, _FETCH_KEYS, "anti"
        )
        enriched = lookup_join(valid, series_lookup, ["series_id"])
        new_rows = materialize(enriched.filter(is_after_high_water_mark()), "recent")
        rows = new_rows.join(
            _first_fetch_per_day(new_rows).hint("merge"), [*_FETCH_KEYS, "date"], "semi"
        )
        rows = rows.withColumnRenamed("fetched_at", "_loaded_at")
        table.append(
            rows.select(*get_table_columns(rows, MARKET)),
            progress,
            high_water_marks.notes(),
        )

    process_available(fetches, lake, JOB_NAME, MARKET.table.full_name, write_batch)


def _find_corrupt_fetches(parsed: DataFrame, series_lookup: DataFrame) -> DataFrame:
    corrupt = parsed.filter(MARKET.is_corrupt()).groupBy(*_FETCH_KEYS)
    return corrupt.agg(F.count("*").alias("corrupt_rows")).join(
        series_lookup, "series_id", "semi"
    )


def _first_fetch_per_day(valid: DataFrame) -> DataFrame:
    """Return the earliest fetch per series and date, excluding late-arriving dates.

    A date is late if an earlier fetch already contained a later date. The window runs over a
    series' distinct dates rather than its fetches, because a frequently polled series can have an
    unbounded number of fetches.
    """
    date_desc_window = Window.partitionBy("series_id").orderBy(F.desc("date"))
    return (
        valid.groupBy("series_id", "date")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .withColumn("_reached_at", F.min("fetched_at").over(date_desc_window))
        .filter(F.col("fetched_at") == F.col("_reached_at"))
        .drop("_reached_at")
    )
