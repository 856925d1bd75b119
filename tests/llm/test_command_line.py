"""Tests for the corpus jobs' command-line interface."""

from tenorlake.llm.__main__ import main


def test_writes_job_output_as_parquet(spark, corpus_dir, corpus_sql, tmp_path):
    main(
        ["chat_examples", "--data", corpus_dir, "--output", str(tmp_path / "examples")]
    )
    examples_df = spark.read.parquet(str(tmp_path / "examples"))
    assert examples_df.count() == len(
        corpus_sql("SELECT DISTINCT conv_id FROM conversations")
    )
    assert examples_df.filter("length(ids) != 4 * length(loss_mask)").isEmpty()
