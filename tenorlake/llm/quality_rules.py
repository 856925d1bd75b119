"""Reject documents whose character or word distribution is an outlier for their language.

Each document has two histograms: one of character classes, and one of its language's most common
words plus a bin for all others. Their Jensen-Shannon distance to the language average detects
markup, menus, all-caps text and word lists without a blocklist. The averages are computed from the
corpus itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.llm.frames import (
    document_id,
    with_row_key,
    map_rows,
    row_key,
    store,
    materialize_join_keys,
    text_or_empty,
)
from tenorlake.llm.text_measures import (
    CHARACTER_CLASSES,
    CharacterClassCounter,
    WordCounts,
    word_counts,
)

WORD_PUNCTUATION = b'.,;:!?"()'
WORDS_PER_FLUSH = 200_000
# Key of the fallback reference, used when a language is unknown or too rare to have its own.
ALL_LANGUAGES = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.3
    common_words: int = 24
    # Minimum number of documents needed to build a reference histogram.
    min_reference_docs: int = 20
    # Bounds the word lists sent to every task; rarer languages share one reference.
    max_languages: int = 1000


def assess_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each row of ``doc_id``, ``text``, ``lang``.

    Returns ``doc_id``, the fields of :class:`WordCounts`, ``base_failed`` (too short or too
    repetitive), ``kept``, ``class_distance``, ``word_distance`` and ``row_key``. Thresholds are
    relaxed for short texts to allow for sampling noise. References average distinct documents and
    are rebuilt without the rows they reject, so neither duplicates nor low-quality text skew them.

    Null and empty texts have no words and fail. Long texts are not truncated. For a null or rare
    language, character classes are compared with all languages and the word distance is null; a
    null distance never rejects a row. Duplicate rows and null ids are treated like any other row.
    Empty input returns no rows, and extra columns are ignored.
    """
    rules = rules or QualityRules()
    language = F.coalesce(F.col("lang").cast("string"), F.lit(ALL_LANGUAGES)).alias(
        "lang"
    )
    texts = docs.select(
        document_id(), row_key("lang"), language, text_or_empty().alias("text")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = store(
        _compute_text_metrics(texts, _find_common_words(texts, rules), rules),
        "measures",
    ).withColumn("base_failed", (F.col("n_words") < rules.min_words) | too_repetitive)
    first_pass = _apply_quality_rules(metrics, metrics.filter("NOT base_failed"), rules)
    return _apply_quality_rules(metrics, first_pass.filter("kept"), rules).select(
        "doc_id",
        *WordCounts._fields,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
        "row_key",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns unchanged."""
    rejected_keys = (
        assess_quality(docs, rules).filter("NOT kept").select("row_key").distinct()
    )
    accepted = with_row_key(docs, "lang").join(
        materialize_join_keys(rejected_keys, "rejected"), "row_key", "anti"
    )
    return accepted.select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance of two probability arrays (base 2, so at most 1)."""

    def divergence_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = F.zip_with(
        left, right, lambda p, q: divergence_term(p, q) + divergence_term(q, p)
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)))


def _normalize_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(None, WORD_PUNCTUATION).split()


def _find_common_words(texts: DataFrame, rules: QualityRules) -> dict[str, list[bytes]]:
    """Return the top words by document frequency for each language with enough documents."""
    doc_counts = texts.filter(F.col("lang") != ALL_LANGUAGES).groupBy("lang").count()
    frequent_languages = doc_counts.filter(F.col("count") >= rules.min_reference_docs)
    top_languages = frequent_languages.orderBy(F.desc("count"), "lang").take(
        rules.max_languages
    )
    languages = {row.lang for row in top_languages}

    def emit_partial_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        while frequencies := _count_document_frequencies(rows, languages):
            for lang, counts in frequencies.items():
                yield from ((lang, word, count) for word, count in counts.items())

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("docs"), "word")
    )
    top_words = (
        map_rows(
            texts.select("lang", "text"),
            emit_partial_counts,
            "lang string, word string, docs long",
            2048,
        )
        .filter(F.col("word").rlike(r"^[\p{L}\p{M}']+$"))
        .groupBy("lang", "word")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("place", rank)
        .filter(F.col("place") <= rules.common_words)
    )
    words_by_lang = defaultdict(list)
    for row in sorted(
        store(top_words, "common-words").collect(), key=lambda row: row.place
    ):
        words_by_lang[row.lang].append(row.word.encode())
    return dict(words_by_lang)


def _count_document_frequencies(
    rows: Iterator[tuple], languages: set[str]
) -> dict[str, Counter]:
    """Count documents per word until the input ends or the entries exceed ``WORDS_PER_FLUSH``."""
    frequencies: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        if lang in languages:
            frequencies[lang].update(set(_normalize_words(text)))
            if sum(map(len, frequencies.values())) > WORDS_PER_FLUSH:
                break
    return frequencies


def _compute_text_metrics(
    texts: DataFrame, common_words: dict[str, list[bytes]], rules: QualityRules
) -> DataFrame:
    class_counter = CharacterClassCounter()

    def compute_metrics(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, lang, text in rows:
            counts, word_bins = word_counts(text), None
            if lang in common_words:
                frequencies = Counter(_normalize_words(text))
                word_bins = [frequencies[word] for word in common_words[lang]]
                word_bins += [0] * (rules.common_words - len(word_bins)) + [
                    counts.n_words - sum(word_bins)
                ]
            reference_lang = lang if word_bins else ALL_LANGUAGES
            yield doc_id, key, reference_lang, len(text), class_counter.histogram(
                text
            ), word_bins, *counts

    ddl = (
        "doc_id long, row_key string, lang string, n_chars long, classes array<long>, "
    )
    ddl += "words array<long>, " + ", ".join(
        f"{name} long" for name in WordCounts._fields
    )
    return map_rows(texts, compute_metrics, ddl)


def _apply_quality_rules(
    metrics: DataFrame, reference_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add both distances from the average of ``reference_docs``, and the ``kept`` flag."""
    distances = {
        "class_distance": _histogram_distance("classes", "n_chars", "usual_classes"),
        "word_distance": _histogram_distance("words", "n_words", "usual_words"),
    }
    is_outlier = _exceeds_threshold(
        "class_distance", rules.max_class_distance, "classes"
    )
    is_outlier |= _exceeds_threshold("word_distance", rules.max_word_distance, "words")
    # Safe to broadcast: there is one reference per language, bounded by ``max_languages``.
    return (
        metrics.join(
            F.broadcast(_build_reference_histograms(reference_docs, rules)),
            "lang",
            "left",
        )
        .withColumns(distances)
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
    )


def _build_reference_histograms(
    reference_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the average histograms per language and across all languages."""

    def mean_histogram(histogram_col: str, total_col: str, n_bins: int) -> Column:
        return F.array(
            *(
                F.avg(F.try_divide(F.col(histogram_col)[i], total_col))
                for i in range(n_bins)
            )
        )

    references = (
        reference_docs.select("lang", "classes", "n_chars", "words", "n_words")
        .distinct()
        .withColumn(
            "lang", F.explode(F.array_distinct(F.array("lang", F.lit(ALL_LANGUAGES))))
        )
        .groupBy("lang")
        .agg(
            F.count("*").alias("examples"),
            mean_histogram("classes", "n_chars", len(CHARACTER_CLASSES)).alias(
                "usual_classes"
            ),
            mean_histogram("words", "n_words", rules.common_words + 1).alias(
                "usual_words"
            ),
        )
    )
    return store(
        references.filter(F.col("examples") >= rules.min_reference_docs), "references"
    )


def _histogram_distance(
    histogram_col: str, total_col: str, reference_col: str
) -> Column:
    proportions = F.transform(histogram_col, lambda count: count / F.col(total_col))
    return F.when(
        F.col(total_col) > 0, jensen_shannon_distance(proportions, F.col(reference_col))
    )


def _exceeds_threshold(
    distance_col: str, threshold: float, histogram_col: str
) -> Column:
    """Check whether a distance exceeds the threshold after allowing for sampling noise.

    Sampling n items into k bins adds about k / (5.5n) to the squared distance; allow k / (4n).
    Characters within a word are not independent, so n is the word count for both histograms.
    """
    noise = F.try_divide(F.size(histogram_col), 4 * F.col("n_words"))
    return F.coalesce(F.col(distance_col) ** 2 > threshold**2 + noise, F.lit(False))
