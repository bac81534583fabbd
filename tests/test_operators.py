"""Tests for the ranking, sampling, graph and enrichment operators against brute-force results on small inputs."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, pmod

from recorte import workspace
from recorte.frames import join_by_hash
from recorte.operators import graph, sampling
from recorte.operators.enrichment import COMPANY_ATTRIBUTES, TAX_ATTRIBUTES, enrich
from recorte.operators.ranking import with_running_total
from tests.comparison import assert_same_rows, sorted_rows
from tests.graphs_by_hand import reference_components, reference_page_rank
from tests.tables import JAN, JUN, make_df, make_sources


def test_running_totals_accumulate_across_buckets(spark):
    rows = [
        (group, value, value % 4)
        for group, size in (("hot", 90), ("cold", 1))
        for value in range(-5, size)
    ]
    df = make_df(spark, "g string, v int, w int", rows)
    totals_df = with_running_total(df, ["g"], ["v"], floor(col("v") / 7), col("w"))
    expected_df = df.selectExpr(
        "*", "sum(w) OVER (PARTITION BY g ORDER BY v)", "sum(w) OVER (PARTITION BY g)"
    )
    assert_same_rows(
        totals_df.select("g", "v", "w", "running_total", "group_total"), expected_df
    )


@pytest.mark.parametrize("kind", ["int", "long"])
def test_join_by_hash_is_exact_despite_hash_collisions(spark, monkeypatch, kind):
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: pmod(F.hash(*cols), lit(2)).cast("long")
    )
    keys = list(itertools.product(["a", "b", "", None], [1, 2, None]))
    df = make_df(
        spark, "name string, number int, _name int", [(*key, 0) for key in keys * 2]
    )
    lookup_df = make_df(
        spark,
        f"name string, number {kind}, value int",
        [(*key, n) for n, key in enumerate(keys[1:] * 2)],
    )
    expected_df = df.join(lookup_df, ["name", "number"])
    assert_same_rows(
        join_by_hash(df, broadcast(lookup_df), ["name", "number"]), expected_df
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_enrich_joins_within_snapshot_and_preserves_duplicates(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    company_sizes = [("1", "1"), ("1", "3"), (None, "5"), ("2", "5")]
    sources = make_sources(
        spark,
        cnpj_estabelecimentos=[
            {"data": JAN, "cnpj_basico": "1"},
            {"data": JUN, "cnpj_basico": "1"},
            {"data": JAN},
        ],
        cnpj_empresas=[
            {"data": JAN, "cnpj_basico": key, "porte": size}
            for key, size in company_sizes
        ],
        cnpj_simples=[{"cnpj_basico": key, "opcao_mei": 1} for key in ("1", "1", None)],
    )
    enriched_df = enrich(sources.establishments, sources.companies, sources.tax_regimes)
    assert enriched_df.columns == [
        *sources.establishments.columns,
        *COMPANY_ATTRIBUTES,
        *TAX_ATTRIBUTES,
    ]
    expected = [(JAN, "1", 1), (JAN, "3", 1), (JUN, None, 1)] * 2 + [(JAN, None, None)]
    assert_same_rows(enriched_df.select("data", "porte", "opcao_mei"), expected)


@pytest.mark.parametrize("edges_per_task", [7, 10_000])
def test_connected_components_on_path_star_and_random_edges(
    spark, monkeypatch, session_option, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_COMBINE", edges_per_task)
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_task)
    rng = random.Random(1)
    nodes = [f"{number:04d}" for number in rng.sample(range(10_000), 600)]
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((leaf, nodes[300]) for leaf in nodes[301:400]),
        ("ç", "ç"),
        ("", "x"),
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(90)] * 2
    rng.shuffle(edges)
    components_df = graph.connected_components(
        make_df(spark, "src string, dst string", [*edges, (None, "x")])
    )
    assert_same_rows(components_df, reference_components(edges))


def test_plan_size_estimates_do_not_compound_across_iterations(
    spark, monkeypatch, session_option
):
    def materialize_and_record_size(df):
        materialized_df = workspace.materialize(df)
        size_estimates.append(
            materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return materialized_df

    size_estimates = []
    monkeypatch.setattr(graph, "materialize", materialize_and_record_size)
    monkeypatch.setattr(graph, "EDGES_PER_COMBINE", 1)
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    graph.connected_components(spark.range(60).selectExpr("id AS src", "id + 1 AS dst"))
    assert len(size_estimates) > 10
    assert max(size_estimates) < 1e60


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, 1, 1), (1, 0, 1), *((leaf, 0, 1) for leaf in range(2, 40))],
        [
            (
                random.Random(n).randrange(40),
                random.Random(-n - 999).randrange(45),
                1 + n % 5,
            )
            for n in range(90)
        ],
    ],
    ids=["no edges", "hub in a cycle", "scattered"],
)
def test_page_rank_converges_to_reference_scores(spark, edges):
    scores_df = graph.page_rank(
        spark.range(50).toDF("node"),
        make_df(spark, "src long, dst long, weight long", edges),
    )
    assert_same_rows(scores_df, reference_page_rank(50, edges))


def test_stratified_sample_is_exact_deterministic_and_counts_duplicates_separately(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 300)
    monkeypatch.setattr(sampling, "CANDIDATES_PER_RANGE", 50)
    rows = (
        [("hot", -1.0)] * 2000
        + [("hot", float(n)) for n in range(2001)]
        + [(None, None)] * 11
        + [("one", 0.0)]
    )
    df = make_df(spark, "stratum string, x double", rows)
    sample = sorted_rows(sampling.stratified_sample(df, ["stratum"], one_in=10))
    sample_sizes = Counter((stratum, weight) for stratum, _, weight in sample)
    assert sample_sizes == {("hot", 4001 / 401): 401, (None, 5.5): 2, ("one", 1.0): 1}
    sampled_row_counts = Counter(row[:2] for row in sample)
    assert sampled_row_counts <= Counter(rows)
    assert abs(sampled_row_counts["hot", -1.0] - 200) < 2.5 * math.sqrt(401)
    monkeypatch.setattr(sampling, "SAFETY_MARGIN", 0.5)
    reordered_df = df.orderBy(desc("x")).repartition(5)
    assert (
        sorted_rows(sampling.stratified_sample(reordered_df, ["stratum"], one_in=10))
        == sample
    )
    assert (
        sorted_rows(sampling.stratified_sample(df, ["stratum"], one_in=10, seed=1))
        != sample
    )
