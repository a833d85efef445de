"""Sample a corpus to target mixture weights using only DataFrame functions.

Documents are grouped into a hierarchy, such as domain, language, source. A token budget is
allocated from the root to the leaves in proportion to the weights. If a node cannot fill its
allocation, the shortfall is redistributed to its siblings; only their combined shortfall is
redistributed to the parent's siblings.

Each leaf is treated as an unbounded sequence of epochs, each a seeded shuffle of its documents,
and contributes the shortest prefix that meets its budget. The prefix is found without sorting the
leaf, and document text is never shuffled as long as the tree is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docvec.llm.frames import (
    nest_columns,
    unnest_columns,
    materialize_to_scratch,
    materialize_with_metrics,
    splittable,
    text_or_empty,
)
from docvec.sources.sizes import MIB

BROADCAST_TREE_BYTES = 16 * MIB

_LEAF_ROW_BYTES = 128


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy.

    Attributes:
        name: Column or expression identifying a document's node at this level. Null is treated as
            a distinct name.
        weights: Weights relative to sibling nodes, keyed by node name or by the full path from the
            root as a tuple. Path keys take precedence. A weight of 0 excludes the node.
        default: Weight for nodes not listed in `weights`.
    """

    name: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Return an expression for the weight of the node at `path`."""
        by_path, by_name = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(F.when(path == F.lit(list(key)), float(weight)))
            else:
                by_name.append(F.when(F.element_at(path, -1) == key, float(weight)))
        return F.coalesce(*by_path, *by_name, F.lit(float(self.default)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents to match the mixture weights and token budget.

    Returns one row per document occurrence, with the input columns plus `mix_path`, `epoch`, `draw`
    and `n_tokens`.

    Each leaf is sampled in order of `epoch`, then `draw`. Documents are never split, so a leaf
    exceeds its budget by less than one document. Rows with the same `doc_id` and text are included
    or excluded together. A budget larger than the available tokens selects all of them, and empty
    input produces an empty result.

    Args:
        total_tokens: Token budget. Defaults to `corpus_share` times the corpus token count.
        max_epochs: Maximum number of times a document can be sampled.
        tokens: Expression for a document's token count; null and negative values count as 0.
            Defaults to the word count plus one end-of-document token. Null text has no words.
    """
    if not levels or max_epochs < 1:
        raise ValueError("a mixture needs at least one level and one epoch")
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1
    level_cols = [
        F.col(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    ]
    nested_df = nest_columns(
        docs,
        path=F.array(*(level_col.cast("string") for level_col in level_cols)),
        n_tokens=F.greatest(tokens.cast("long"), F.lit(0)),
        identity=F.xxhash64("doc_id", text_or_empty()),
    )
    doc_sizes_df = materialize_to_scratch(nested_df.drop("row"))
    leaf_totals_df, metrics = materialize_with_metrics(
        doc_sizes_df.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("docs")
        ),
        tokens=F.sum("supply"),
        bytes=F.sum(F.octet_length(F.array_join("path", "")) + _LEAF_ROW_BYTES),
    )
    join_strategy = (
        F.broadcast if (metrics["bytes"] or 0) <= BROADCAST_TREE_BYTES else splittable
    )
    if total_tokens is None:
        total_tokens = round(corpus_share * (metrics["tokens"] or 0))

    budgets_df = compute_leaf_budgets(
        leaf_totals_df, levels, total_tokens, max_epochs
    ).where("budget > 0")
    leaves_df = materialize_to_scratch(
        leaf_totals_df.join(budgets_df, "path").selectExpr(
            "path",
            "docs",
            "budget DIV supply AS whole_epochs",
            "budget % supply AS wanted",
        )
    )

    def sampling_hash(epoch_col: str) -> Column:
        return F.xxhash64(
            F.lit(seed).cast("long"), F.col(epoch_col).cast("long"), "identity"
        )

    # For a leaf with n documents, bucket the final epoch into sqrt(n) bands by hash range. Band
    # totals locate the budget cutoff, so only the sqrt(n) documents in that band need sorting.
    banded_df = (
        doc_sizes_df.join(join_strategy(leaves_df.where("wanted > 0")), "path")
        .withColumn("draw", sampling_hash("whole_epochs"))
        .withColumn("band", F.floor(F.col("draw") / 2.0**64 * F.sqrt("docs")))
    )
    cutoff_bands_df = join_strategy(_find_budget_cutoffs(banded_df, "band"))
    candidates_df = banded_df.drop("wanted").join(cutoff_bands_df, ["path", "band"])
    cutoffs_df = _find_budget_cutoffs(candidates_df, "draw").select(
        "path", F.col("draw").alias("cutoff")
    )
    plan_df = materialize_to_scratch(leaves_df.join(cutoffs_df, "path", "left"))

    in_partial_epoch = F.when(
        sampling_hash("whole_epochs") <= F.col("cutoff"), 1
    ).otherwise(0)
    num_epochs = F.col("whole_epochs").cast("int") + in_partial_epoch
    sampled_df = nested_df.join(join_strategy(plan_df), "path").withColumn(
        "epoch", F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1)))
    )
    mixed_df = sampled_df.withColumns(
        {"mix_path": F.col("path"), "draw": sampling_hash("epoch")}
    )
    return unnest_columns(mixed_df, "mix_path", "epoch", "draw", "n_tokens")


def compute_leaf_budgets(
    leaf_totals_df: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Compute the token `budget` for each leaf `path` from its tokens per epoch (`supply`)."""
    prefixes = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    weight_filters = [
        level.weight_of(prefix) > 0
        for level, prefix in zip(levels, prefixes, strict=True)
    ]
    eligible_df = leaf_totals_df.where(reduce(and_, weight_filters))
    budgets_df = None
    for depth, (level, prefix) in enumerate(zip(levels, prefixes, strict=True)):
        nodes_df = (
            eligible_df.groupBy(prefix.alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumn("weight", level.weight_of(F.col("path")))
            .withColumn("parent", F.slice("path", 1, depth))
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("shared", F.lit(total_tokens).cast("long"))
        else:
            nodes_df = nodes_df.join(budgets_df.toDF("parent", "shared"), "parent")
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return budgets_df


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate the same tokens per unit weight to each sibling, capped at its capacity.

    This is weighted max-min fair allocation. Siblings are sorted by capacity-to-weight ratio. Each
    node gives a candidate rate by assuming that exactly the preceding siblings are saturated, and
    the actual rate is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_ratio = F.col("capacity") / F.col("weight")
    preceding_window = sibling_window.orderBy(capacity_ratio, "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(capacity_ratio.desc(), F.desc("path"))
    remaining_budget = F.col("shared") - F.coalesce(
        F.sum("capacity").over(preceding_window), F.lit(0)
    )
    fair_share = F.max("rate").over(sibling_window) * F.col("weight")
    rounding_remainder = F.col("shared") - F.sum("whole").over(sibling_window)
    rounding_adjustment = (
        F.count("*").over(remaining_window) <= rounding_remainder
    ).cast("long")
    return (
        nodes_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(remaining_window)
        )
        .withColumn("whole", F.floor(F.least("capacity", fair_share)))
        .select(
            "path",
            F.least("capacity", F.col("whole") + rounding_adjustment).alias("budget"),
        )
    )


def _find_budget_cutoffs(df: DataFrame, order: str) -> DataFrame:
    """Find the `order` value at which each leaf's running token total reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from rows with that value.
    """
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy("path", "wanted", order)
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "wanted",
            F.col("wanted")
            - F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0)),
        )
        .where("wanted BETWEEN 1 AND tokens")
        .drop("tokens")
    )
