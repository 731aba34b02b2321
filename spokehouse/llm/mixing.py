"""Corpus sampling to target mixture weights, using only DataFrame functions.

Documents are grouped into a hierarchy, typically by domain, language and source. A token budget is
allocated top-down in proportion to the weights. A node's shortfall is redistributed to its siblings
first, and to the level above only once they are all exhausted. Each leaf then samples its documents
epoch by epoch until its budget is met, with a different seeded order for each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import row_key, store, text_or_empty, split_words
from spokehouse.operators.joins import join_dimension

# Prefix lengths of the 64-bit sort key, used in turn to narrow down the partial-epoch cutoff. This
# avoids sorting a whole leaf: only the bucket containing the cutoff (1/65,536 of it) is sorted.
SEARCH_BITS = (8, 16, 64)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping key and the relative weights of sibling nodes.

    Nodes missing from `weights`, including the null-key node, use `default_weight`. A weight of
    zero excludes a node and its entire subtree.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= w < math.inf for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative.")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    annotate: bool = True,
) -> DataFrame:
    """Sample `docs` to the target mixture, returning one row each time a document is sampled.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the token count of `docs`.
    Each document is sampled at most `max_epochs` times, so a larger budget is not met. Documents
    are never truncated: a leaf includes every document that starts within its budget. `tokens`
    gives the document length and defaults to the word count plus an end token. Lengths that are
    null or below 1 count as 1.

    Null text is treated as empty, null keys form their own node, and null ids are treated like any
    other id. Rows with the same id and text share a sort key and are sampled together. All columns
    pass through, but `annotate` adds or replaces `epoch` and `n_tokens`. Empty input returns an
    empty DataFrame.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1.")
    token_count = F.size(split_words(text_or_empty())) + 1 if tokens is None else tokens
    keys = [
        F.col(level.key) if isinstance(level.key, str) else level.key
        for level in levels
    ]
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.array(*(key.cast("string") for key in keys)).alias("path"),
        row_key(),
        F.greatest(token_count.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    doc_sizes = store(keyed_docs.drop("document"))
    leaves = store(doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("n_tokens")))
    if total_tokens is None:
        total_tokens = round(
            corpus_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
        )
    quotas = store(
        allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs).selectExpr(
            "path", "budget DIV n_tokens AS whole_epochs", "budget % n_tokens AS wanted"
        )
    )
    sort_key = F.xxhash64(F.lit(seed), "whole_epochs", "row_key")
    cutoffs = _find_partial_epoch_cutoffs(
        join_dimension(doc_sizes, quotas, "path", "inner"), sort_key
    )
    sampling_plan = store(
        quotas.join(cutoffs, "path", "left").select(
            "path", "whole_epochs", "last_place"
        )
    )

    n_copies = F.col("whole_epochs") + F.when(
        sort_key <= F.col("last_place"), 1
    ).otherwise(0)
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies.cast("int") - 1))
    sampled = join_dimension(keyed_docs, sampling_plan, "path", "inner").withColumn(
        "epoch", F.explode(epochs)
    )
    for name in ("epoch", "n_tokens") if annotate else ():
        sampled = sampled.withColumn(
            "document", F.col("document").withField(name, F.col(name))
        )
    return sampled.select("document.*")


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Add a `budget` column to `leaves` (`path`, `n_tokens`), dropping zero-weight subtrees.

    Uses weighted water-filling: each sibling gets `min(supply, fill_level * weight)`, where
    `fill_level` is chosen to use up the parent's budget. With siblings ordered by
    `supply / weight`, assuming that all those before a given sibling are exhausted yields a lower
    bound on the fill level. The largest of these bounds is exact.
    """
    weights = [
        lookup(F.col("path")[depth], level.weights, level.default_weight).cast("double")
        for depth, level in enumerate(levels)
    ]
    leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("supply") / F.col("weight"), "node"
    )
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    preceding_window = sibling_window.rowsBetween(frame_start, -1)
    full_window = sibling_window.rowsBetween(frame_start, frame_end)
    remaining_window = (
        Window.partitionBy("parent")
        .orderBy(F.desc(F.col("supply") / F.col("weight")), F.desc("node"))
        .rowsBetween(frame_start, 0)
    )
    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("supply").over(preceding_window), F.lit(0)
    )
    fill_level = F.max(remaining_budget / F.sum("weight").over(remaining_window)).over(
        full_window
    )

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(
            F.slice("path", 1, depth).alias("parent"),
            F.slice("path", 1, depth + 1).alias("node"),
            weight.alias("weight"),
        ).agg((max_epochs * F.sum("n_tokens")).alias("supply"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            nodes = nodes.join(budgets.toDF("parent", "budget"), "parent")
        budgets = nodes.select("node", F.least("supply", fill_level * F.col("weight")))
    leaf_budgets = leaves.join(budgets.toDF("path", "budget"), "path")
    return leaf_budgets.withColumn("budget", F.round("budget").cast("long"))


def lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up `key` in a small mapping, falling back to `default`."""
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _find_partial_epoch_cutoffs(doc_sizes: DataFrame, sort_key: Column) -> DataFrame:
    """Return the inclusive sort key cutoff (`last_place`) for each leaf with a partial epoch."""
    candidates = doc_sizes.filter("wanted > 0").select(
        "path", "wanted", "n_tokens", sort_key.alias("place")
    )
    bucket_window = Window.partitionBy("path").orderBy("cell")
    preceding_tokens = F.sum("n_tokens").over(bucket_window) - F.col("n_tokens")
    cutoffs = None
    for bits in SEARCH_BITS:
        if cutoffs is not None:
            candidates = store(
                candidates.drop("wanted").join(cutoffs, ["path", "cell"])
            )
        candidates = candidates.withColumn("cell", F.shiftright("place", 64 - bits))
        buckets = candidates.groupBy("path", "wanted", "cell").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        cutoffs = (
            buckets.withColumn("wanted", F.col("wanted") - preceding_tokens)
            .filter("wanted BETWEEN 1 AND n_tokens")
            .select("path", "cell", "wanted")
        )
    return cutoffs.select("path", F.col("cell").alias("last_place"))
