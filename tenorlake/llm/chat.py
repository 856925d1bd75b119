"""Convert a table of chat turns to token ids with loss masks, and audit the result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.chat_template import SpecialTokens
from tenorlake.llm.encoders import TOKEN_ID_DTYPE
from tenorlake.llm.frames import map_rows, store, text_or_empty
from tenorlake.operators.ranking import with_positions

# Per-turn overhead on top of role and text, so that empty turns also count towards part size.
TURN_BYTES = 32


def format_conversations(
    turns_df: DataFrame, template: SpecialTokens, part_bytes: int = 1 << 20
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, ``is_whole``, ``ids`` (little-endian unsigned 32-bit integers)
    and ``loss_mask`` (one byte per id). Each conversation produces one row unless it exceeds
    ``part_bytes``, in which case it is split at turn boundaries and distributed across tasks.
    Concatenating its rows in ``part`` order gives the same ids as the unsplit conversation.

    Null roles and texts are treated as empty, and long texts are never split. Rows with a null
    ``conv_id`` form one conversation. Null turn numbers sort last, ties are broken by role and
    text, and duplicates are kept. Empty input returns no rows, and other columns are ignored.
    """
    normalized_df = turns_df.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turn_size = F.octet_length("role") + F.octet_length("text") + TURN_BYTES
    sizes_df = normalized_df.groupBy("conversation").agg(F.sum(turn_size).alias("size"))
    oversized_df = store(
        sizes_df.filter(F.col("size") > part_bytes), "long-conversations"
    )

    parts_df = normalized_df.withColumns(
        {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    )
    if not oversized_df.isEmpty():
        to_split_df = normalized_df.join(oversized_df, "conversation", "semi")
        split_df = with_positions(
            to_split_df, ["conversation"], sort_cols, turn_size
        ).select(
            *normalized_df.columns,
            F.floor(F.col("position") / part_bytes),
            F.lit(False),
        )
        parts_df = parts_df.join(oversized_df, "conversation", "anti").union(split_df)

    def encode_parts(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, itemgetter(0, 1, 2)):
            ids, mask = template.assemble(row[3:] for row in group)
            yield *key, ids.tobytes(), mask.tobytes()

    sorted_df = (
        parts_df.repartition("conversation", "part")
        .sortWithinPartitions("conversation.id", "part", *sort_cols)
        .select("conversation.id", "part", "is_whole", "role", "text")
    )
    schema = "conv_id long, part long, is_whole boolean, ids binary, loss_mask binary"
    return map_rows(sorted_df, encode_parts, schema, rows_at_once=64)


def audit_conversations(formatted_df: DataFrame, template: SpecialTokens) -> DataFrame:
    """Decode formatted conversations and checksum their turns and training targets.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, over each turn's
    newline-terminated role and text; ``loss_chars`` and ``loss_sha256``, over the text selected by
    the loss mask; ``formatted_chars`` and ``n_tokens``. Text is shuffled again only for split
    conversations, so that their parts can be hashed incrementally in order.
    """

    def decode_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, is_whole, id_bytes, mask_bytes in rows:
            ids = np.frombuffer(id_bytes, TOKEN_ID_DTYPE)
            rendered = template.render(ids)
            turns = template.parse(rendered)
            loss_text = template.trained_text(ids, np.frombuffer(mask_bytes, bool))
            texts = ["".join(f"{role}\n{text}\n" for role, text in turns), loss_text]
            if is_whole:
                texts = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
            counts = [len(turns), len(loss_text), len(rendered), len(ids)]
            yield conv_id, is_whole, part, texts, counts

    decoded_df = map_rows(
        formatted_df.select("conv_id", "part", "is_whole", "ids", "loss_mask"),
        decode_parts,
        "conv_id long, is_digested boolean, part long, texts array<string>, counts array<long>",
        rows_at_once=64,
    )
    return map_rows(
        decoded_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _merge_parts,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_tokens long",
        rows_at_once=64,
    )


def _merge_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, is_hashed), parts in groupby(rows, itemgetter(0, 1)):
        hashers, totals = [hashlib.sha256(), hashlib.sha256()], np.zeros(4, np.int64)
        for *_, texts, counts in parts:
            totals += counts
            for hasher, text in zip(hashers, texts, strict=True):
                hasher.update(text.encode())
        turns_hash, loss_hash = (
            texts if is_hashed else (hasher.hexdigest() for hasher in hashers)
        )
        n_turns, loss_chars, formatted_chars, n_tokens = totals.tolist()
        yield conv_id, n_turns, turns_hash, loss_chars, loss_hash, formatted_chars, n_tokens
