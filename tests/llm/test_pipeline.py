"""End-to-end tests for the pipeline from documents to packed sequences."""

import pytest

import corpus_pipeline
from tenorlake.llm.frames import store
from tests.llm.corpora import (
    create_documents,
    edge_case_rows,
    generate_prose,
    replace_words,
    with_clashing_columns,
)
from tests.support import session_settings, to_sorted_tuples


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run with keys joined to texts by broadcast join, then by the shuffle join for large corpora."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr("tenorlake.llm.frames.MAX_BROADCAST_BYTES", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_settings(spark, settings):
        yield


def test_each_stage_processes_previous_stage_output(spark, byte_encoder, either_join):
    clean_rows = [
        (n, generate_prose(n, 200), "en", f"src{n % 3 * 8}") for n in range(100, 160)
    ]
    bad_rows = [
        (200, generate_prose(200).upper()),
        (201, clean_rows[0][1]),
        (202, replace_words(clean_rows[1][1], 0, 1)),
    ]
    docs = with_clashing_columns(
        create_documents(spark, [*edge_case_rows(), *clean_rows, *bad_rows])
    )
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    dropped_by_stage = []
    for name, stage in filters:
        filtered_df = store(stage(spark, docs, ""), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids = to_sorted_tuples(docs, "doc_id")
        for row in to_sorted_tuples(filtered_df, "doc_id"):
            dropped_ids.remove(row)
        dropped_by_stage.append([doc_id for (doc_id,) in dropped_ids])
        docs = filtered_df
    assert dropped_by_stage[:3] == [[1, 2, 3, 9, 200], [None, 5, 201], [202]]

    pieces = to_sorted_tuples(pack(spark, docs, ""), "doc_id", "length")
    texts = to_sorted_tuples(docs, "doc_id", "text")
    assert {doc_id for doc_id, _ in pieces} == {doc_id for doc_id, _ in texts}
    assert sum(n for _, n in pieces) == sum(
        len(byte_encoder.encode(t)) + 1 for _, t in texts
    )


def test_mix_sources_samples_70_percent_of_equal_length_documents(spark):
    docs = create_documents(
        spark, [(n, generate_prose(1), "en", f"src{n % 2 * 16}") for n in range(100)]
    )
    source_counts = to_sorted_tuples(
        corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count()
    )
    assert source_counts == [("src0", 47), ("src16", 24)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
