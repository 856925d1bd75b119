"""Tests for sequence packing: histogram-based planning and round trips of real token ids."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenorlake.llm import jobs
from tenorlake.llm.encoders import BYTE_BPE_FILE, TOKEN_ID_DTYPE
from tenorlake.llm.packing import assemble_sequences, cut_pieces, place_pieces
from tenorlake.llm.packing_plan import plan_sequences, sequence_count
from tenorlake.session import create_small_df
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import to_records, to_sorted_tuples


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def build_packing_plan(lengths, capacity):
    return plan_sequences(
        np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    )


def get_sequence_lengths(pieces):
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    return list(sizes.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_places_every_piece_once_within_capacity(lengths):
    plan = build_packing_plan(lengths, 24)
    assert all(sum(pattern.lengths) <= 24 for pattern in plan)
    assert sorted(n for pieces, repeats in plan for n in pieces * repeats) == sorted(
        lengths
    )


def test_exact_fills_outperform_best_fit_decreasing():
    # Best fit alone packs both length-4 pieces together and then needs a third sequence.
    assert sequence_count(build_packing_plan([4, 4, 3, 3, 3, 3], 10)) == 2


def test_exact_fills_do_not_starve_long_pieces():
    assert sequence_count(build_packing_plan([11, 4] * 40, 16)) == 40


def test_planning_scales_to_large_piece_counts():
    counts = np.zeros(11, np.int64)
    counts[[3, 4]] = 2 * 10**12, 10**12
    assert plan_sequences(counts) == [((4, 3, 3), 10**12)]


def test_job_matches_reference_token_ids_and_packs_near_optimally(
    spark, corpus_dir, corpus_sql, token_ids
):
    pieces = to_records(jobs.packed_pieces(spark, corpus_dir))
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        pieces_by_doc[piece["doc_id"]].append(piece)
    for row in corpus_sql("FROM documents"):
        ids = np.array(token_ids(row["text"]), TOKEN_ID_DTYPE)
        start = 0
        for index, piece in enumerate(pieces_by_doc[row["doc_id"]]):
            assert (piece["piece"], piece["start"]) == (index, start)
            assert index == 0 or piece["length"] == 2048
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
    sizes = get_sequence_lengths(pieces)
    assert max(sizes) == 2048 and len(sizes) <= sum(sizes) / 2048 + 2


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, byte_encoder, token_ids
):
    docs = with_clashing_columns(create_documents(spark, edge_case_rows()))
    placed_df = place_pieces(cut_pieces(docs, byte_encoder, 512), 512)
    sequences = {
        row["sequence_id"]: row for row in to_records(assemble_sequences(placed_df))
    }
    for piece in to_records(placed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
    packed_ids = np.frombuffer(
        b"".join(row["ids"] for row in sequences.values()), TOKEN_ID_DTYPE
    )
    assert sorted(packed_ids) == sorted(
        n for row in edge_case_rows() for n in token_ids(row[1])
    )


def test_placement_is_independent_of_partitioning(spark, byte_encoder):
    docs = create_documents(
        spark, [generate_prose(seed, 3 + seed % 9) for seed in range(60)]
    )
    first, second = (
        to_sorted_tuples(place_pieces(cut_pieces(df, byte_encoder, 16), 16))
        for df in (docs, docs.repartition(3))
    )
    assert first == second


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark, byte_encoder):
    assert (
        place_pieces(cut_pieces(create_documents(spark, []), byte_encoder)).count() == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            create_small_df(spark, [(3,), (9,), (None,)], "length long"), capacity=8
        )
