from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, md5

import corpus_pipeline
from recorte.llm import recipe
from recorte.llm.mixing import compute_leaf_budgets
from recorte.llm.pretokens import SPLIT_PATTERN
from recorte.llm.token_rates import with_token_estimate
from tests.llm.corpus import documents, edge_case_rows, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_byte_vocabulary()


@pytest.fixture(scope="module")
def tokens_of(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_token_estimate_is_exact_for_single_text_groups(
    spark, tables, vocabulary, tokens_of
):
    rows = edge_case_rows() + read_table_rows(tables, "documents", "doc_id", "text")
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["group", "rate", "tokens"], lit("x"))
    )
    estimated = with_token_estimate(
        docs.withColumn("digest", md5("text")), vocabulary, ["digest"]
    )
    assert estimated.columns == [
        "doc_id",
        "text",
        "group",
        "rate",
        "tokens_origem",
        "digest",
        "tokens",
    ]
    actual = Counter((row.doc_id, row.tokens) for row in estimated.collect())
    assert actual == Counter((key, tokens_of(text)) for key, text in rows)


def test_pipeline_mixture_matches_token_budget_shares(spark, large_tables, tokens_of):
    def count_tokens_by_leaf(docs):
        totals = Counter()
        for *leaf, text in docs.select(
            recipe.source_domain(col("source")), "lang", "source", "text"
        ).collect():
            totals[tuple(leaf)] += tokens_of(text)
        return totals

    def compute_shares(leaf_tokens, level):
        names = {leaf[level] for leaf in leaf_tokens}
        total = sum(leaf_tokens.values())
        return {
            name: sum(
                count for leaf, count in leaf_tokens.items() if leaf[level] == name
            )
            / total
            for name in names
        }

    docs = spark.read.parquet(f"{large_tables}/documents.parquet")
    available = [
        (list(leaf), tokens) for leaf, tokens in count_tokens_by_leaf(docs).items()
    ]
    budgets = compute_leaf_budgets(
        spark.createDataFrame(available, "leaf array<string>, tokens long"),
        recipe.build_mixture(),
    )
    expected = {tuple(leaf): budget for leaf, budget in budgets.collect()}
    sampled = count_tokens_by_leaf(
        corpus_pipeline.mix_sources(spark, docs, large_tables)
    )
    assert compute_shares(sampled, 0) == pytest.approx(
        compute_shares(expected, 0), abs=0.01
    )
    assert compute_shares(sampled, 1) == pytest.approx(
        compute_shares(expected, 1), abs=0.01
    )
