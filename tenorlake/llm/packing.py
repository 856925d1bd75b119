"""Pack tokenized documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are split (Ding et al. 2024). One packing plan is built from
the corpus-wide length histogram, and each piece gets a slot by its rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.llm.encoders import TOKEN_ID_DTYPE, Encoder
from tenorlake.llm.frames import (
    document_id,
    map_rows,
    get_shuffle_partitions,
    store,
    text_or_empty,
)
from tenorlake.llm.packing_plan import Pattern, plan_sequences
from tenorlake.session import create_small_df

CAPACITY = 2048


def cut_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces one piece containing only the EOS token. Every row is a separate
    document, even if duplicated or missing an id. Empty input returns no rows; other columns are ignored.
    """

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = np.append(encoder.encode(text), eos_id).astype(TOKEN_ID_DTYPE)
            end_offsets = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece, end in enumerate(end_offsets):
                start = max(end - capacity, 0)
                yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    ddl = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        docs.select(document_id(), text_or_empty().alias("text")),
        tokenize_and_split,
        ddl,
    )


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by a
    hash of the whole row, so the result does not depend on input partitioning. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all other columns are shuffled once.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    n_buckets = get_shuffle_partitions(pieces.sparkSession)
    # Salt each length before ranking to avoid skew: full pieces are a quarter of a typical corpus.
    salted = pieces.select(
        "length", F.xxhash64("*").alias("order"), F.struct("*").alias("row")
    )
    salted = salted.withColumn("lane", F.pmod("order", F.lit(n_buckets)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_sizes = store(
        salted.groupBy("length", "lane").count().withColumn("earlier", rank_offset),
        "lanes",
    )

    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in bucket_sizes.groupBy(length_or_zero).sum("count").collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}.")
    slots = create_small_df(
        pieces.sparkSession,
        _pattern_slots(plan_sequences(counts)),
        "length long, first_rank long, seats long, per_sequence long, sequence long, start long",
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("order")
    )
    return (
        salted.join(bucket_sizes, ["length", "lane"])
        .withColumn("rank", F.col("earlier") + rank_in_bucket - 1)
        # Broadcast the plan: it has only a few rows per length, regardless of corpus size.
        .join(F.broadcast(slots), "length")
        .withColumn("seat", F.col("rank") - F.col("first_rank"))
        .filter("0 <= seat AND seat < seats")
        .select(
            "row.*",
            F.expr("sequence + seat DIV per_sequence").alias("sequence_id"),
            F.expr("start + seat % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pattern_slots(plan: list[Pattern]) -> Iterator[tuple]:
    """Yield the rank range and first slot position for each piece length in each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in plan:
        start = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, start
            next_rank[length] += per_sequence * repeats
            start += per_sequence * length
        sequence_id += repeats
