"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and returns a report."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.llm.chat import format_conversations
from tenorlake.llm.chat_template import SpecialTokens
from tenorlake.llm.encoders import BYTE_BPE_FILE, SENTENCEPIECE_BPE_FILE, load_encoder
from tenorlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tenorlake.llm.frames import store, text_or_empty
from tenorlake.llm.line_dedup import drop_repeated_lines
from tenorlake.llm.mixing import Mixture, apply_mixture, plan_mixture
from tenorlake.llm.near_dedup import near_duplicates
from tenorlake.llm.packing import CAPACITY, cut_pieces, place_pieces
from tenorlake.llm.quality_classifier import classify_quality
from tenorlake.llm.quality_rules import assess_quality
from tenorlake.llm.recipe import standard_mixture
from tenorlake.llm.sharding import row_size, shard_documents
from tenorlake.llm.shingles import Similarity
from tenorlake.llm.tables import read_table
from tenorlake.llm.token_counts import count_tokens

# The trailing number in a page's URL path is its document id.
URL_DOC_ID_PATTERN = r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)"


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate group, using shingles of ``width`` words."""
    return near_duplicates(
        read_table(spark, data_dir), Similarity(width, percent)
    ).drop("row_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = CAPACITY
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = cut_pieces(
        read_table(spark, data_dir), load_encoder(BYTE_BPE_FILE), capacity
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, distances from its language, and whether it is kept."""
    return assess_quality(read_table(spark, data_dir)).drop("row_key")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each conversation and build a loss mask over the assistant's replies."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns, SpecialTokens(load_encoder(BYTE_BPE_FILE)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier corpus line from each document's text."""
    return drop_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site labels.

    A document with no crawled page gets a fallback URL with its source as host and language as path.
    """
    docs = read_table(spark, data_dir)
    url_doc_id = (
        F.regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    pages = (
        read_table(spark, data_dir, "pages")
        .groupBy(url_doc_id)
        .agg(F.min("url").alias("url"))
    )
    fallback_url = F.concat(F.lit("//"), F.concat_ws("/", "source", "lang"), F.lit("/"))
    urls = docs.select("doc_id", fallback_url.alias("stand_in")).join(
        pages, "doc_id", "left"
    )
    urls = urls.select("doc_id", F.coalesce("url", "stand_in").alias("url"))
    return classify_quality(docs, read_table(spark, data_dir, "labels"), urls)


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after sharding.

    Shards are balanced by bytes rather than assigned by key, so ``grown_shard`` cannot be predicted.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return shard_documents(docs, n_shards).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(
    spark: SparkSession, data_dir: str, mixture: Mixture | None = None
) -> DataFrame:
    """Return a training mixture's documents and token counts, one row per document and epoch."""
    mixture = mixture or standard_mixture(share=1.0, max_epochs=3)
    counts = count_tokens(
        read_table(spark, data_dir), load_encoder(BYTE_BPE_FILE), ("lang", "source")
    )
    token_counts = store(counts.drop("n_bytes"), "token-counts")
    mixed = apply_mixture(token_counts, plan_mixture(token_counts, mixture), mixture)
    return mixed.withColumn("leaf", F.array_join(mixture.path(), "/"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and mark the longest in each as kept."""
    groups = find_exact_duplicates(
        read_table(spark, data_dir),
        content=remove_whitespace(text_or_empty()),
        rank=-F.length(text_or_empty()),
        describe=lambda content: F.sha2(content, 256),
    )
    return groups.drop("row_key").withColumnRenamed("description", "text_sha256")


def token_lengths(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a context of ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, data_dir), load_encoder(SENTENCEPIECE_BPE_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


JOBS = (
    quality_verdicts,
    quality_scores,
    exact_duplicate_groups,
    near_duplicate_groups,
    deduplicated_lines,
    token_lengths,
    mixed_documents,
    packed_pieces,
    shard_manifest,
    chat_examples,
)


def equivalent_sql(job_name: str) -> str:
    """Return the DuckDB query equivalent to a job. It expects views named after the tables."""
    return (resources.files("tenorlake.llm") / "sql" / f"{job_name}.sql").read_text(
        "utf-8"
    )
