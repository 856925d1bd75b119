"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

The token budget is allocated top-down. A node that cannot fill its share is capped at its capacity,
and the shortfall is redistributed to its siblings by weight; only what they cannot cover moves to
other branches. Each leaf then samples its documents in seeded epochs until it reaches its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.values import ColumnOrName, as_column
from tenorlake.llm.frames import document_id, store
from tenorlake.operators.lookup import lookup_join


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: the label column and each label's weight among its siblings.

    Unlisted labels default to a weight of 1, and a weight of 0 excludes the branch.
    """

    label: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Mixture:
    """Configuration for a corpus mixture.

    ``levels`` are ordered from the root down, and ``overrides`` sets individual node weights by
    path. The budget is ``total_tokens`` if set, otherwise ``share`` of the corpus. No document is
    sampled more than ``max_epochs`` times.
    """

    levels: Sequence[Level]
    overrides: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
            *self.overrides.values(),
        ]
        values += (weight for level in self.levels for weight in level.weights.values())
        if not self.levels or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "A mixture needs a level, and its numbers must be finite and from 0."
            )

    def path(self) -> Column:
        """Return a document's leaf path, treating null labels as empty strings."""
        labels = (as_column(level.label).cast("string") for level in self.levels)
        return F.array(*(F.coalesce(label, F.lit("")) for label in labels))

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` labels of ``path``."""
        by_label = self.levels[depth - 1].weights
        by_path = {
            key: value for key, value in self.overrides.items() if len(key) == depth
        }
        cases = [
            (F.slice(path, 1, depth) == F.lit(list(k)), v) for k, v in by_path.items()
        ]
        cases += [
            (path[depth - 1] == label, value) for label, value in by_label.items()
        ]
        return F.coalesce(
            *(F.when(condition, float(value)) for condition, value in cases), F.lit(1.0)
        )

    def order(self, epoch: Column) -> Column:
        """Return a document's seeded sort key for the given epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, "doc_id")


def plan_mixture(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute leaf budgets from a materialized table of ``doc_id``, ``n_tokens`` and level columns.

    Returns per ``path``: ``supply``, ``budget``, ``full_epochs``, and the ``cutoff`` of the final
    partial epoch. The cutoff is the first document that reaches the budget, so a leaf overshoots by
    less than one document. If the whole corpus cannot fill the budget, every leaf uses all its epochs.
    Null token counts are treated as 0, and leaves without tokens get no budget.
    """
    tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("tokens")
    doc_tokens = token_counts.select(
        document_id(), mixture.path().alias("path"), tokens
    )
    leaves = doc_tokens.groupBy("path").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("docs")
    )
    budgets = store(_allocate_budgets(store(leaves, "leaves"), mixture), "budgets")
    plan = budgets.join(_compute_cutoffs(doc_tokens, budgets, mixture), "path", "left")
    return store(
        plan.select("path", "supply", "budget", "full_epochs", "cutoff"), "mixture"
    )


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    mixture: Mixture,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the documents selected by ``plan``, once for each epoch that includes them.

    If ``epoch_column`` is set, it holds the zero-based epoch, overwriting any column of that name.

    The plan has one row per leaf, so texts are filtered without a shuffle. Documents are never
    truncated, and empty ones are sampled like any other. Rows that share an id (including null) in a
    leaf are kept or dropped together. Empty input returns no rows, and other columns are preserved.
    """
    rows = docs.select(
        document_id(), mixture.path().alias("path"), F.struct("*").alias("row")
    )
    in_last_epoch = mixture.order(F.col("full_epochs")) <= F.col("cutoff")
    row = (
        F.col("row").withField(epoch_column, F.col("epoch"))
        if epoch_column
        else F.col("row")
    )
    return (
        lookup_join(rows, plan, ["path"])
        .withColumn(
            "reads", F.col("full_epochs") + F.when(in_last_epoch, 1).otherwise(0)
        )
        .filter("reads > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("reads") - 1)))
        .select(row.alias("row"))
        .select("row.*")
    )


def _allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the token budget top-down, one level at a time."""
    path = F.col("path")
    depths = range(1, len(mixture.levels) + 1)
    is_included = (
        F.array_min(F.array(*(mixture.weight(path, depth) for depth in depths))) > 0
    )
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    leaves = leaves.filter(is_included & (F.col("supply") > 0))

    budgets = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg((F.sum("supply") * mixture.max_epochs).alias("capacity"))
            .withColumn("weight", mixture.weight(path, depth))
            .withColumn("parent", F.slice(path, 1, depth - 1))
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(total_budget)))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return (
        leaves.join(budgets, "path")
        .withColumn("budget", F.round("budget").cast("long"))
        .withColumn("full_epochs", F.expr("budget DIV supply").cast("int"))
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit of weight, up to their capacity.

    Siblings are sorted by capacity per weight. Each candidate fill level assumes that those before
    it are saturated and the rest share the remaining budget. No candidate exceeds the true level,
    and the correct one equals it, so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = (F.col("capacity") / F.col("weight"), F.col("path"))
    allocated = F.sum("capacity").over(sibling_window.orderBy(*sort_keys)) - F.col(
        "capacity"
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(key.desc() for key in sort_keys))
    )
    fill_level = F.max("guess").over(sibling_window)
    return nodes.withColumn(
        "guess", (F.col("parent_budget") - allocated) / remaining_weight
    ).select("path", F.least("capacity", fill_level * F.col("weight")).alias("budget"))


def _compute_cutoffs(
    doc_tokens: DataFrame, budgets: DataFrame, mixture: Mixture
) -> DataFrame:
    """Find the sort key at which each leaf reaches its budget in its last epoch.

    A leaf of n documents is aggregated into about sqrt(n) range buckets of the sort key, and only the
    bucket that reaches the budget is sorted. This keeps windows small even for billions of documents.
    """
    partial_epochs = budgets.withColumn(
        "needed", F.col("budget") % F.col("supply")
    ).filter("needed > 0")
    bucketed = (
        lookup_join(doc_tokens, partial_epochs, ["path"])
        .withColumn("cutoff", mixture.order(F.col("full_epochs")))
        .withColumn("stretch", F.floor(F.col("cutoff") / 2.0**64 * F.sqrt("docs")))
    )
    cutoff_buckets = store(_find_cutoff_step(bucketed, "stretch"), "last-stretches")
    candidates = lookup_join(
        bucketed.drop("needed"), cutoff_buckets, ["path", "stretch"]
    )
    return _find_cutoff_step(candidates, "cutoff").drop("needed")


def _find_cutoff_step(df: DataFrame, step_column: str) -> DataFrame:
    """Per path, find the step where cumulative tokens reach ``needed``, and how many it must supply."""
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_column)
    ) - F.col("tokens")
    return (
        df.groupBy("path", "needed", step_column)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("needed", F.col("needed") - prior_tokens)
        .filter("0 < needed AND needed <= tokens")
        .select("path", step_column, "needed")
    )
