"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema. Nulls, duplicate rows and extra columns are
handled as documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.llm.encoders import BYTE_BPE_FILE, load_encoder
from tenorlake.llm.exact_dedup import drop_exact_duplicates
from tenorlake.llm.frames import store
from tenorlake.llm.mixing import apply_mixture, plan_mixture
from tenorlake.llm.near_dedup import drop_near_duplicates
from tenorlake.llm.packing import cut_pieces, place_pieces
from tenorlake.llm.quality_rules import drop_low_quality
from tenorlake.llm.recipe import standard_mixture
from tenorlake.llm.shingles import Similarity
from tenorlake.llm.tables import read_table
from tenorlake.llm.token_counts import count_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are clustered at 80% similarity of five-word shingles. Blank texts are retained.
    """
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the tokens without replacement, as close to the target weights as possible.

    A null language or source is treated as a separate category.
    """
    mixture = standard_mixture(share=0.7, max_epochs=1)
    token_counts = store(
        count_tokens(docs, load_encoder(BYTE_BPE_FILE), ("lang", "source")),
        "token-counts",
    )
    return apply_mixture(
        docs, plan_mixture(token_counts, mixture), mixture, epoch_column=None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk with its token ids, their checksum, sequence and offset.

    Every row is packed, including duplicates. Null text is treated as empty.
    """
    packed = place_pieces(cut_pieces(docs, load_encoder(BYTE_BPE_FILE)))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
