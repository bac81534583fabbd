import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from recorte.errors import SettingsError
from recorte.llm import mixing, queries, recipe
from recorte.llm.mixing import MixtureLevel, Mixture
from tests.llm.corpus import read_table_rows, split_words

SCHEMA = "doc_id long, source string, text string"


def compute_budgets(spark, token_counts, mixture):
    rows = [(leaf.split("/"), size) for leaf, size in token_counts.items()]
    leaves_df = spark.createDataFrame(rows, "leaf array<string>, tokens long")
    return {
        "/".join(leaf): budget
        for leaf, budget in mixing.compute_leaf_budgets(leaves_df, mixture).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_parent_level(spark):
    token_counts = {
        "web/en/a": 30,
        "web/en/b": 9000,
        "web/de/a": 10,
        "web/de/b": 15,
        "web/fr/a": 9000,
        "books/en/c": 40,
        "books/de/c": 20,
        "news/en/d": 9000,
        "news/de/d": 9000,
        "spam/en/e": 9000,
    }
    levels = [
        MixtureLevel("domain", {"web": 2, "spam": 0}),
        MixtureLevel("lang", {"en": 2, ("news", "en"): 3}),
        MixtureLevel("source"),
    ]
    # books is capped at 120 of its 300-token target, leaving 720 for web and 360 for news. web/de is capped at 50 of
    # its 180, so web/en and web/fr split the remaining 670 at 2:1. web/en/a is capped at 60; web/en/b gets the rest.
    assert compute_budgets(
        spark, token_counts, Mixture(levels, tokens=1200, max_epochs=2)
    ) == {
        "web/en/a": 60,
        "web/en/b": 387,
        "web/de/a": 20,
        "web/de/b": 30,
        "web/fr/a": 223,
        "books/en/c": 80,
        "books/de/c": 40,
        "news/en/d": 270,
        "news/de/d": 90,
    }


@pytest.mark.parametrize("share", [0, 0.9, 4])
def test_budgets_sum_to_target_and_respect_max_epochs(spark, share):
    rng = random.Random(4)
    token_counts = {
        f"{parent}/{child}": 2 * rng.choice([1, 7, 300, 10**11])
        for parent in range(9)
        for child in range(12)
    }
    weights = {str(name): rng.uniform(0.01, 5) for name in range(12)}
    budgets = compute_budgets(
        spark,
        token_counts,
        Mixture(
            [MixtureLevel("top", weights), MixtureLevel("low", weights)],
            share=share,
            max_epochs=1.5,
        ),
    )
    assert sum(budgets.values()) == round(min(share, 1.5) * sum(token_counts.values()))
    assert all(0 <= budgets[leaf] <= 1.5 * size for leaf, size in token_counts.items())


def reference_allocation(
    capacities: dict[tuple, int], weights: list[dict], budget: float, node: tuple = ()
) -> dict:
    """Return tokens per leaf by recursive water-filling: split `budget` by weight, capping each child at capacity."""
    if len(node) == len(weights):
        return {"/".join(node): budget}
    child_capacities = Counter()
    level_weights = weights[len(node)]
    for leaf, capacity in capacities.items():
        if leaf[: len(node)] == node:
            child_capacities[leaf[len(node)]] += capacity
    allocation = {}
    for child in sorted(
        child_capacities, key=lambda name: child_capacities[name] / level_weights[name]
    ):
        child_budget = min(
            budget
            * level_weights[child]
            / sum(map(level_weights.get, child_capacities)),
            child_capacities.pop(child),
        )
        allocation |= reference_allocation(
            capacities, weights, child_budget, (*node, child)
        )
        budget -= child_budget
    return allocation


def test_random_tree_budgets_match_top_down_water_filling(spark):
    rng = random.Random(8)
    token_counts = {
        tuple(rng.choices("abcde", k=3)): int(10 ** rng.uniform(1, 6))
        for _ in range(60)
    }
    weights = [{name: rng.uniform(0.1, 3) for name in "abcde"} for _ in range(3)]
    target_tokens = sum(token_counts.values())
    mixture = Mixture(
        [
            MixtureLevel(str(depth), level_weights)
            for depth, level_weights in enumerate(weights)
        ],
        tokens=target_tokens,
        max_epochs=2,
    )
    expected = reference_allocation(
        {leaf: 2 * size for leaf, size in token_counts.items()}, weights, target_tokens
    )
    budgets = compute_budgets(
        spark, {"/".join(leaf): size for leaf, size in token_counts.items()}, mixture
    )
    assert budgets == pytest.approx(expected, abs=3)


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(spark, as_if_large):
    rng = random.Random(5)
    sources = rng.choices(["hot", "mid", "rare"], [20, 6, 2], k=900)
    rows = [
        (doc_id, source, "w " * rng.randint(1, 30))
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    epochs_df = docs.withColumns(
        {"size": mixing.word_count(col("text")), "epoch": explode(lit([0, 1, 2, 3, 4]))}
    )
    sort_key = xxhash64(lit(11), col("epoch").cast("long"), xxhash64("doc_id"), "size")
    sampled_tokens, expected = Counter(), []
    for row in sorted(
        epochs_df.withColumn("turn", sort_key).collect(),
        key=lambda row: (row.epoch, row.turn % 2**64),
    ):
        if sampled_tokens[row.source] < 3500:
            sampled_tokens[row.source] += row.size
            expected.append((row.doc_id, row.epoch))

    mixed_df = mixing.sample_mixture(
        docs.repartition(5),
        Mixture([MixtureLevel("source")], tokens=10_500, max_epochs=5, seed=11),
    )
    assert sorted((row.doc_id, row.epoch) for row in mixed_df.collect()) == sorted(
        expected
    )
    assert max(epoch for _, epoch in expected) >= 2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, "same", "a b")] * 30 + [
        (None, None, "a b c d e"),
        (2, "long", "w " * 50_000),
    ]
    rows += [(3, "none", None), (4, "none", ""), (5, "same", " \n")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["epoch", "leaf", "row", "size"], lit("x"))
    )
    mixture = Mixture([MixtureLevel("source")], tokens=50, max_epochs=2)
    mixed_df = mixing.sample_mixture(docs, mixture)
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        "epoch_origem",
        "leaf",
        "row",
        "size",
        "epoch",
    ]
    sample_counts = Counter((row.doc_id, row.epoch) for row in mixed_df.collect())
    assert sample_counts == {(1, 0): 10, (None, 0): 1, (None, 1): 1, (2, 0): 1}
    assert mixing.sample_mixture(docs.limit(0), mixture).collect() == []
    with pytest.raises(SettingsError):
        Mixture([MixtureLevel("source", {"same": -1})])


def test_mixture_query_matches_domain_weights_without_python_udfs(spark, large_tables):
    result_df = queries.source_mixture(spark, large_tables)
    sampled_tokens = defaultdict(int)
    for row in result_df.collect():
        sampled_tokens[row.domain] += row.n_tokens
    total_tokens = sum(
        len(split_words(text))
        for (text,) in read_table_rows(large_tables, "documents", "text")
    )
    expected = {
        name: 0.8 * total_tokens * weight
        for name, weight in recipe.DOMAIN_WEIGHTS.items()
    }
    assert sampled_tokens == pytest.approx(expected, rel=0.04)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
