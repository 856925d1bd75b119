"""Score document quality from text features and a per-site prior.

A logistic regression scores the text. Its prior is the rate of good documents on the same path,
shrunk towards the host rate, which is in turn shrunk towards the corpus rate. The shrinkage at each
level is estimated from the variance between its sites (empirical Bayes).

Most sites in a crawl have no labelled page, so every document contributes to its site's rate: its
label if it has one, and otherwise a soft label weighted by the text model's reliability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.frames import document_id, map_rows, store, text_or_empty
from tenorlake.llm.text_measures import CharacterClassCounter, word_counts

# Captures the host (without "www." or port) and the first directory of the path.
URL_PARTS_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
# Minimum and maximum weight of a site's prior, as an equivalent number of labels.
PRIOR_WEIGHTS = (1.0, 10_000.0)
NEWTON_STEPS = 25
# Columns summed per site: weighted positives, weights (1 per label) and squared weights.
TOTAL_COLUMNS = ("good", "weight", "squares")


def classify_quality(
    docs: DataFrame, labels: DataFrame, urls: DataFrame, max_training_rows: int = 20_000
) -> DataFrame:
    """Estimate the probability that each row is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for some documents, and ``urls`` has
    ``doc_id`` and ``url``. The text model is fitted to at most ``max_training_rows`` labelled rows,
    sampled by hash. Site rates are leave-one-out: they exclude the row's own contribution.

    Returns ``doc_id``, ``host``, ``path``, ``label``, ``text_evidence`` (a log likelihood ratio),
    ``host_rate``, ``path_rate``, ``quality_score`` and ``kept`` (a score of at least 0.5).

    Null text is treated as empty, and long texts are not truncated. Labels other than 0 and 1 are
    ignored. Multiple labels for one id are averaged, and multiple URLs resolve to the lexicographic
    minimum. Rows without an id or URL are grouped under the empty host. Duplicate rows get the same
    result. Without labels, every row scores 0.5. Empty input returns no rows, and extra columns are
    ignored.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(document_id())
    doc_urls = urls.groupBy(document_id()).agg(F.lower(F.min("url")).alias("url"))
    url = F.coalesce("url", F.lit(""))
    df = store(
        _extract_features(docs)
        .join(
            store(labels_by_doc.agg(F.avg("quality").alias("label")), "labels"),
            "doc_id",
            "left",
        )
        .join(store(doc_urls, "urls"), "doc_id", "left")
        .select(
            "doc_id",
            "features",
            "label",
            F.regexp_extract(url, URL_PARTS_PATTERN, 1).alias("host"),
            F.regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
        ),
        "features",
    )
    log_odds, base_log_odds = _fit_text_model(df, max_training_rows)
    df = _with_site_contributions(
        df.withColumn("text_evidence", log_odds - base_log_odds), _sigmoid(log_odds)
    )
    site_stats, corpus_rate, host_prior_weight, path_prior_weight = (
        _aggregate_site_stats(df)
    )

    def leave_one_out_rate(level: str, prior: Column, prior_weight: float) -> Column:
        good, weight = (
            F.col(f"{level}_{name}") - F.col(name) for name in ("good", "weight")
        )
        return _posterior(good, weight, prior, prior_weight)

    # Avoid division by zero: the rate of a very large site with only good pages rounds to 1.
    prior_log_odds = F.log(
        F.col("path_rate") / F.greatest(1 - F.col("path_rate"), F.lit(math.ulp(1)))
    )
    return (
        df.join(site_stats, ["host", "path"])
        .withColumn(
            "host_rate", leave_one_out_rate("host", corpus_rate, host_prior_weight)
        )
        .withColumn(
            "path_rate",
            leave_one_out_rate("path", F.col("host_rate"), path_prior_weight),
        )
        .select(
            "doc_id", "host", "path", "label", "text_evidence", "host_rate", "path_rate"
        )
        .withColumn("quality_score", _sigmoid(prior_log_odds + F.col("text_evidence")))
        .withColumn("kept", F.col("quality_score") >= 0.5)
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    """Extract language-independent features: character class and repetition ratios, and lengths."""
    class_counter = CharacterClassCounter()

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            counts = word_counts(text)
            n_lines = text.count("\n") + 1
            n_words = max(counts.n_words, 1)
            ratios = [
                *(class_counter.histogram(text) / max(len(text), 1)),
                counts.n_symbols / max(counts.word_chars, 1),
                counts.n_repeat_words / n_words,
                counts.n_dup_lines / n_lines,
                len(set(text.encode().split())) / n_words,
                1 / n_words,
            ]
            lengths = [n_words, counts.word_chars / n_words, n_words / n_lines]
            yield doc_id, np.concatenate([ratios, np.sqrt(ratios), np.log1p(lengths)])

    texts = docs.select(document_id(), text_or_empty().alias("text"))
    return map_rows(texts, featurize, "doc_id long, features array<double>")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_text_model(df: DataFrame, max_training_rows: int) -> tuple[Column, float]:
    """Return the fitted log odds and the training base log odds, which the site prior replaces."""
    labelled = df.filter("label IS NOT NULL")
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample to twice the limit first, so that each task does not send a full sample of its own.
    candidates = labelled.filter(
        sample_key * labelled.count() < 2 * max_training_rows
    ).sort(sample_key, "features")
    sample = candidates.select("features", "label").limit(max_training_rows).toArrow()
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return F.lit(0.0), 0.0
    *coefficients, intercept = _fit_logistic(
        np.stack(sample["features"].to_numpy()), labels
    )
    base_log_odds = math.log(labels.mean() / (1 - labels.mean()))
    terms = (
        F.col("features")[i] * coefficient for i, coefficient in enumerate(coefficients)
    )
    return sum(terms, F.lit(intercept)), base_log_odds


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression and return its coefficients followed by the intercept.

    Uses Newton's method with a unit L2 penalty on standardized features.
    """
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - weights
        )
    coefficients = weights[:-1] / scale
    return [*coefficients.tolist(), float(weights[-1] - coefficients @ mean)]


def _with_site_contributions(df: DataFrame, probability: Column) -> DataFrame:
    """Add each row's ``TOTAL_COLUMNS``, given the text model's ``probability`` that it is good.

    A site's mean probability rises linearly with its true rate, from the mean of bad documents to
    that of good ones (Bella et al. 2010). An unlabelled row contributes its probability minus the
    former, and its weight is the difference between the two means: 1 for a perfect model and 0 for
    an uninformative one. This keeps unlabelled pages from diluting a site's labels.
    """
    linear_fit = df.agg(
        F.regr_slope(probability, "label"), F.regr_intercept(probability, "label")
    ).first()
    reliability = min(max(linear_fit[0] or 0.0, 0.0), 1.0)
    soft_label = probability - linear_fit[1] if reliability else F.lit(0.0)
    weight = F.when(F.isnull("label"), reliability).otherwise(1.0)
    contributions = (F.coalesce("label", soft_label), weight, weight * weight)
    return df.withColumns(dict(zip(TOTAL_COLUMNS, contributions, strict=True)))


def _aggregate_site_stats(df: DataFrame) -> tuple[DataFrame, Column, float, float]:
    """Return ``TOTAL_COLUMNS`` sums per host and path, the corpus rate, and both prior weights."""
    path_aggs = [F.sum(name).alias(f"path_{name}") for name in TOTAL_COLUMNS]
    host_aggs = [F.sum(f"path_{name}").alias(f"host_{name}") for name in TOTAL_COLUMNS]
    path_stats = store(df.groupBy("host", "path").agg(*path_aggs), "paths")
    host_stats = store(path_stats.groupBy("host").agg(*host_aggs), "hosts")
    site_stats = store(path_stats.join(host_stats, "host"), "sites")

    good, weight, _ = (
        F.lit(total or 0.0) for total in path_stats.agg(*host_aggs).first()
    )
    corpus_rate = _posterior(good, weight, F.lit(0.5), 2)
    host_prior_weight = _estimate_prior_weight(host_stats, "host", corpus_rate)
    host_rate = _posterior(
        F.col("host_good"), F.col("host_weight"), corpus_rate, host_prior_weight
    )
    return (
        site_stats,
        corpus_rate,
        host_prior_weight,
        _estimate_prior_weight(site_stats, "path", host_rate),
    )


def _posterior(
    good: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the posterior mean, clamping observed rates that soft labels push outside [0, 1]."""
    clamped_good = F.greatest(F.least(good, weight), F.lit(0.0))
    return (clamped_good + prior_weight * prior) / (weight + prior_weight)


def _estimate_prior_weight(site_stats: DataFrame, level: str, prior: Column) -> float:
    """Estimate the beta prior's weight from site overdispersion, by the method of moments."""
    good, weight, squared_weights = (F.col(f"{level}_{name}") for name in TOTAL_COLUMNS)
    variance = prior * (1 - prior)
    excess_variance = F.sum((good - weight * prior) ** 2 / weight - variance)
    correlation = F.try_divide(
        excess_variance, F.sum((weight - squared_weights / weight) * variance)
    )
    rho = site_stats.filter(weight > 1).agg(correlation).first()[0]
    min_weight, max_weight = PRIOR_WEIGHTS
    return (
        min(max(1 / rho - 1, min_weight), max_weight) if rho and rho > 0 else max_weight
    )
