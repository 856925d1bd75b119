"""A provider that replays a recorded feed, for test runs and offline use.

Recorded rows are joined to each request, so the source itself performs no I/O.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.parsing import real_day
from tenorlake.operators.lookup import lookup_join
from tenorlake.operators.projection import with_columns_once
from tenorlake.session import materialize
from tenorlake.sources.provider import Provider

ROWS_PER_PAGE = 50_000

_REQUEST_COLUMNS = ["series_id", "releases", "first", "last"]
_RECORDED_COLUMNS = ["date", "value", "realtime_start", "realtime_end", "fetched_at"]


def create_replay_provider(
    recording: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> Provider:
    """Create a provider that serves a landed feed in pages of about ``rows_per_page`` rows.

    A request fails if its series is missing from the feed or contains an invalid date.
    """
    parsed = with_columns_once(recording, {"day": real_day("date")})

    def attach_recorded_rows(requests: DataFrame) -> DataFrame:
        series_stats = parsed.groupBy("series_id").agg(
            F.ceil(F.count("*") / rows_per_page).alias("pages"),
            F.bool_or(F.isnotnull("date") & F.isnull("day")).alias("is_corrupt"),
        )
        error = F.when(F.isnull("pages"), "is not in the recording")
        error = error.when(F.col("is_corrupt"), "has a date that is no real day")
        planned_requests = requests.join(series_stats, "series_id", "left").withColumn(
            "fault", error
        )
        planned_requests = materialize(planned_requests.drop("is_corrupt"), "requests")

        # Salt the hash with the input partition ID so duplicate rows do not skew a single page.
        page = F.pmod(F.xxhash64(*_RECORDED_COLUMNS, "split"), "pages").alias("page")
        salted = parsed.withColumn("split", F.spark_partition_id())
        pages = (
            lookup_join(
                salted, planned_requests.filter(F.isnull("fault")), ["series_id"]
            )
            .filter(_matches_request())
            .select(*_REQUEST_COLUMNS, page, F.struct(*_RECORDED_COLUMNS).alias("row"))
            .groupBy(*_REQUEST_COLUMNS, "page")
            .agg(F.collect_list("row").alias("rows"))
        )
        failed_requests = planned_requests.filter(F.isnotnull("fault")).drop("pages")
        return pages.drop("page").unionByName(failed_requests, allowMissingColumns=True)

    return Provider(lambda: _replay_response, prepare=attach_recorded_rows)


def _matches_request() -> Column:
    """Build the predicate that matches a recorded row to its request.

    Releases with unparseable realtime dates always match, so that the load can flag them.
    """
    in_range = F.col("day").between(F.col("first"), F.col("last"))
    is_published = F.coalesce(real_day("realtime_start"), "day") <= F.col("last")
    is_malformed = F.isnotnull("realtime_start") & real_day("realtime_start").isNull()
    is_malformed |= F.isnotnull("realtime_end") & real_day("realtime_end").isNull()
    return F.when(
        F.col("releases"), (in_range & is_published) | is_malformed
    ).otherwise(in_range)


def _replay_response(
    series_id: str,
    start: date,
    end: date,
    rows: pa.StructArray | None,
    fault: str | None,
    releases: bool = False,
) -> pa.Table:
    if fault:
        raise LookupError(f"series {series_id} {fault}")
    return pa.Table.from_struct_array(rows)
