"""Count tokens exactly, encoding large documents as overlapping chunks across executors.

A *barrier* is a position between two characters that provably no token spans, so the tokens between
two barriers are the same in a chunk as in the full text. Adjacent chunks are joined at the first
barrier in their overlap, which is a token boundary in both encodings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.encoders import Encoder
from tenorlake.llm.frames import (
    document_id,
    map_rows,
    get_shuffle_partitions,
    store,
    text_or_empty,
)

OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    label_cols: tuple[str, ...] = (),
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, plus ``label_cols`` as strings.

    The count matches encoding the full text at once, regardless of chunk size. A chunk with no
    barrier in its overlap is retried with a larger overlap, up to the end of the text if needed.

    Null and empty texts have 0 tokens. Every row is counted, including duplicates and null ids.
    Empty input returns no rows, and extra columns are ignored.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    label_values = F.array(*(F.col(name).cast("string") for name in label_cols)).cast(
        "array<string>"
    )
    texts = docs.select(
        document_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        label_values.alias("labels"),
        text_or_empty().alias("text"),
    )
    is_large = F.col("n_bytes") > chunk_chars
    small_doc_counts = map_rows(
        texts.filter(~is_large),
        lambda rows: ((*row[:-1], len(encoder.encode(row[-1]))) for row in rows),
        "doc_id long, n_bytes long, labels array<string>, n_tokens long",
    )
    large_docs = store(
        texts.filter(is_large).withColumn("serial", F.monotonically_increasing_id()),
        "huge",
    )
    totals = _sum_chunk_tokens(
        large_docs.select("serial", "text"), encoder, chunk_chars, overlap_chars
    )
    return small_doc_counts.unionByName(
        large_docs.join(totals, "serial").drop("serial", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *(F.col("labels")[i].alias(name) for i, name in enumerate(label_cols)),
    )


def _sum_chunk_tokens(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``serial``, summed over contiguous, non-overlapping chunk spans."""
    max_start = F.length("text").cast("long") - 1
    pending = texts.withColumn(
        "starts", F.sequence(F.lit(0), max_start, F.lit(chunk_chars))
    )
    all_spans = None
    while True:
        spans = store(
            _encode_chunks(pending, encoder, chunk_chars, overlap), "chunk-counts"
        )
        all_spans = spans if all_spans is None else all_spans.union(spans)
        failed = spans.filter("n_tokens IS NULL")
        if failed.isEmpty():
            break
        retries = failed.groupBy("serial").agg(F.collect_list("start").alias("starts"))
        pending = texts.join(retries, "serial")
        overlap = overlap * OVERLAP_GROWTH_FACTOR

    # The spans cover a text exactly only if each one begins where the previous one ends.
    is_contiguous = F.sum(F.col("end") - F.col("begin")) == F.max("end")
    total = F.when(is_contiguous, F.sum("n_tokens")).otherwise(
        F.raise_error("Chunks do not meet.")
    )
    return (
        all_spans.filter("n_tokens IS NOT NULL")
        .groupBy("serial")
        .agg(total.alias("n_tokens"))
    )


def _encode_chunks(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Encode the chunks at ``starts`` and count the tokens in each one's non-overlapping span."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, text, starts in rows:
            for start in starts:
                stop = start + chunk_chars + overlap
                yield row_id, start, text[start:stop], stop >= len(text)

    def count_span_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, start, chunk, is_last in rows:
            offsets = encoder.token_starts(chunk)
            begin = _find_split_boundary(encoder, chunk, offsets, 0) if start else 0
            if begin is None or begin > chunk_chars:
                continue  # The span of an earlier chunk covers all of this one.
            end = _find_split_boundary(encoder, chunk, offsets, chunk_chars) or (
                len(chunk) if is_last else None
            )
            if end is None:
                yield row_id, start, None, None, None
            else:
                n_tokens = np.count_nonzero((offsets >= begin) & (offsets < end))
                yield row_id, start, start + begin, start + end, n_tokens

    chunks = map_rows(
        texts,
        split_into_chunks,
        "serial long, start long, chunk string, is_last boolean",
        16,
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "serial", "start"
    )
    return map_rows(
        repartitioned,
        count_span_tokens,
        "serial long, start long, begin long, end long, n_tokens long",
    )


def _find_split_boundary(
    encoder: Encoder, chunk: str, offsets: np.ndarray, after: int
) -> int | None:
    """Return the first token boundary beyond ``after`` that is a barrier, or None."""
    boundaries = map(int, offsets[offsets > after])
    return next(
        (pos for pos in boundaries if encoder.is_barrier(chunk[pos - 1 : pos + 1])),
        None,
    )
