"""Mix data sources to target weights using hierarchical token budgets, in pure Spark SQL.

The corpus is modeled as a tree, for example domain, language and source. Each node splits its token budget among its
children by weight. A child's shortfall is redistributed to its siblings first, and to other branches only if the
siblings cannot cover it. Each leaf then samples its documents in epochs, each with its own seeded order, until its
budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from recorte.errors import SettingsError
from recorte.frames import column, hashable_columns, rename_conflicting_columns
from recorte.operators.ranking import with_running_total
from recorte.operators.skew import join_lookup, join_materialized
from recorte.workspace import materialize, stage


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the `column` that holds its node names, and each node's weight relative to its siblings.

    `weights` is keyed by node name or by the tuple of names from the root to the node. Tuple keys take precedence.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in `path`."""
        name = element_at(path, -1)
        entries = self.weights.items()
        by_path = [
            when(path == lit(list(key)), value)
            for key, value in entries
            if isinstance(key, tuple)
        ]
        by_name = [
            when(name == key, value) for key, value in entries if isinstance(key, str)
        ]
        return coalesce(*by_path, *by_name, lit(self.default)).cast("double")


@dataclass(frozen=True)
class Mixture:
    """Sampling config: `tokens` in total or, if unset, a `share` of the corpus, with at most `max_epochs` per leaf."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (level.default, *level.weights.values())
        ]
        amounts = [*weights, self.tokens or 0, self.share, self.max_epochs]
        if not self.levels or not all(amount >= 0 for amount in amounts):
            raise SettingsError(
                "A mixture needs a level, and no weight or amount may be negative."
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for tokens before tokenization. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Compute each `node`'s `budget` from its `weight`, its `capacity` and its `parent`'s `allowance`.

    Uses water-filling: all children get the same number of tokens per unit of weight, except those that reach capacity
    first. Rounding is applied to the running totals so that the shares add up exactly.
    """
    capacity = col("capacity")
    weight = col("weight")
    allowance = col("allowance")
    fill_window = Window.partitionBy("parent").orderBy(capacity / weight, "node")
    running_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sibling_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        desc(capacity / weight), desc("node")
    )

    # Candidate water level, assuming exactly the preceding children are at capacity. The actual level is the maximum.
    water_level = (allowance - F.sum(capacity).over(running_window) + capacity) / F.sum(
        weight
    ).over(reverse_window)
    is_full = col("is_full")
    remaining = allowance - F.sum(when(is_full, capacity).otherwise(0)).over(
        sibling_window
    )
    cumulative = F.round(
        remaining * try_divide("open_weight", F.max("open_weight").over(sibling_window))
    ).cast("long")
    allocation = col("reached") - lag("reached", default=0).over(fill_window)
    return (
        children.withColumn("level", water_level)
        .withColumn("is_full", capacity / weight <= F.max("level").over(sibling_window))
        .withColumn(
            "open_weight",
            F.sum(when(is_full, 0.0).otherwise(weight)).over(running_window),
        )
        .withColumn("reached", cumulative)
        .select(
            "node",
            when(is_full, capacity)
            .otherwise(least(allocation, capacity))
            .alias("budget"),
        )
    )


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `leaf` and `budget`, given each `leaf` (its path from the root as an array of names) and its `tokens`.

    Leaves with no tokens or with a zero weight on their path are excluded. The budgets sum to the mixture's target, or
    to the total available within `max_epochs` if that is smaller.
    """
    paths = [F.slice("leaf", 1, depth) for depth in range(len(mixture.levels) + 1)]
    eligible = leaves.withColumn(
        "capacity", floor(col("tokens") * float(mixture.max_epochs))
    ).filter("capacity > 0")
    for level, path in zip(mixture.levels, paths[1:], strict=True):
        eligible = eligible.filter(level.weight(path) > 0)

    target = (
        F.round(F.sum("tokens") * mixture.share)
        if mixture.tokens is None
        else F.max(lit(mixture.tokens))
    )
    budgets = leaves.groupBy(paths[0].alias("node")).agg(
        target.cast("long").alias("budget")
    )
    for level, parent, path in zip(mixture.levels, paths[:-1], paths[1:], strict=True):
        nodes = eligible.groupBy(parent.alias("parent"), path.alias("node")).agg(
            F.sum("capacity").alias("capacity")
        )
        weighted = nodes.withColumn("weight", level.weight(col("node")))
        budgets = _allocate_budgets(
            weighted.join(budgets.toDF("parent", "allowance"), "parent")
        )
    return budgets.toDF("leaf", "budget")


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Sample `docs` according to `mixture`, returning each row once per zero-based `epoch` in which it is selected.

    `tokens` is the size of a row and defaults to the word count of `text`. Documents are never truncated, so the one
    that crosses a leaf's budget is included. The order within an epoch depends on the seed, `doc_id` and size, not on
    partitioning.

    A null name is treated as a regular node with its level's default weight. Rows without tokens, such as null and
    empty texts, are never sampled. Duplicate rows and rows with null ids each count separately. An existing `epoch`
    column is renamed with the suffix `_origem`. Empty input returns no rows. A very long text is sampled whole or not
    at all, so a leaf may exceed its budget by up to the size of that text.
    """
    size = coalesce(
        (word_count(col("text")) if tokens is None else tokens).cast("long"), lit(0)
    )
    output_names = rename_conflicting_columns(docs, ["epoch"]).columns
    rows = docs.select(
        struct(
            *(
                column(old).alias(new)
                for old, new in zip(docs.columns, output_names, strict=True)
            )
        ).alias("row"),
        array(*(column(level.column).cast("string") for level in mixture.levels)).alias(
            "leaf"
        ),
        size.alias("size"),
        xxhash64("doc_id").alias("identity"),
        xxhash64(*hashable_columns(docs)).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    rows = stage(rows).filter(col("size") > 0)
    leaves = materialize(
        rows.groupBy("leaf").agg(
            F.sum("size").alias("tokens"), count("*").alias("documents")
        )
    )
    plan = materialize(
        leaves.join(compute_leaf_budgets(leaves, mixture), "leaf").select(
            "leaf",
            expr("budget div tokens").alias("whole_epochs"),
            (col("budget") % col("tokens")).alias("rest"),
            ceil(sqrt("documents")).alias("ranges"),
        )
    )

    # Full epochs include every row, so only the final partial epoch needs sorting, and only to find its cutoff.
    # A leaf of n rows is sorted in sqrt(n) buckets of sqrt(n) rows, so no bucket or set of totals overloads a task.
    uniform = (
        shiftrightunsigned(
            xxhash64(lit(mixture.seed), "whole_epochs", "identity", "size"), 11
        )
        / 2.0**53
    )
    sort_key = struct(uniform.alias("draw"), "content", "number")
    keyed_rows = join_materialized(rows.drop("row"), plan, ["leaf"]).withColumn(
        "turn", sort_key
    )
    totals = with_running_total(
        keyed_rows, ["leaf"], ["turn"], floor(uniform * col("ranges")), col("size")
    )
    within_budget = totals.filter(col("running_total") - col("size") < col("rest"))
    cutoffs = plan.join(
        within_budget.groupBy("leaf").agg(F.max("turn").alias("last_turn")),
        "leaf",
        "left",
    )

    epochs = col("whole_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(0)
    sampled = (
        join_lookup(rows, cutoffs, ["leaf"])
        .withColumn("epochs", epochs.cast("int"))
        .filter(col("epochs") > 0)
    )
    return sampled.select(
        "row.*", explode(sequence(lit(0), col("epochs") - 1)).alias("epoch")
    )
