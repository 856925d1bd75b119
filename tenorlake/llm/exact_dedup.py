"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.frames import (
    document_id,
    filter_kept_rows,
    row_key,
    store,
    materialize_join_keys,
    text_or_empty,
)

# ASCII whitespace: tab, line feed, vertical tab, form feed, carriage return and space.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace so that texts differing only in formatting compare equal."""
    for character in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def hash_128(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Crafted collisions are harmless, as bytes are compared later."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    rank: Column | None = None,
    describe: Callable[[Column], Column] = F.octet_length,
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group rows by identical ``content`` and report, for each row, which document is kept.

    ``content`` defaults to the text. The row with the lowest ``rank`` is kept, with ties broken by
    the smallest id. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_key`` and
    ``description``, which is ``describe`` applied to the content.

    The first pass groups only hashes. Texts with a duplicate hash are then fetched and grouped by
    their bytes, so a hash collision cannot merge two different texts.

    Null and empty texts are treated as equal, and texts of any length are compared in full. Null
    ids sort last. Each group has exactly one kept row, even if the input has duplicate rows.
    Empty input returns no rows, and other columns are ignored.
    """
    content = text_or_empty() if content is None else content
    rank = F.lit(0) if rank is None else rank
    contents = docs.select(
        document_id(), row_key(), rank.alias("rank"), content.alias("content")
    )
    hashed = store(
        contents.select(
            "doc_id",
            "row_key",
            content_hash(F.col("content")).alias("hash"),
            describe(F.col("content")).alias("description"),
        ),
        "content-hashes",
    )
    duplicate_hashes = store(
        hashed.groupBy("hash").count().filter("count > 1"), "repeated-hashes"
    )
    candidate_keys = (
        hashed.join(duplicate_hashes, "hash", "semi").select("row_key").distinct()
    )
    candidates = store(
        contents.join(
            materialize_join_keys(candidate_keys, "suspect-keys"), "row_key", "semi"
        ).withColumns(
            {
                "hash": content_hash(F.col("content")),
                "serial": F.monotonically_increasing_id(),
            }
        ),
        "suspect-texts",
    )
    sort_key = F.struct(
        "rank", F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", "serial"
    )
    groups = store(
        candidates.groupBy("hash", "content").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
        ),
        "equal-texts",
    )
    verified_rows = candidates.join(groups, ["hash", "content"]).select(
        "doc_id",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("leader.serial")).alias("kept"),
        "row_key",
        describe(F.col("content")).alias("description"),
    )
    unique_rows = hashed.join(duplicate_hashes, "hash", "anti").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1), "kept": F.lit(True)}
    )
    return verified_rows.unionByName(unique_rows.drop("hash"))


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, content, rank))
