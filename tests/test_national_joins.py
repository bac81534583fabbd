"""Tests for Bloom filter and bucketed joins against national tables when neither side can be broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, date_add, lit, rand, spark_partition_id

from recorte.operators import bloom, enrichment
from recorte.operators.bloom import BloomFilter, Shape, bloom_semi_join, semi_join
from recorte.operators.enrichment import add_company, add_tax_regime, enrich
from recorte.sinks.company_buckets import CompanyBuckets
from recorte.sources.tables import COMPANIES_TABLE, TAX_REGIMES_TABLE, Sources
from tests.comparison import assert_same_rows
from tests.plans import get_executed_nodes, recorded_jobs, count_shuffled_rows
from tests.tables import DEC, JAN, JUN, write_tables, make_df, make_sources

pytestmark = pytest.mark.usefixtures("small_tasks")


def make_keys_df(spark, *range_args: int):
    return spark.range(*range_args).select(
        col("id").cast("string").alias("cnpj_basico")
    )


def create_establishments_df(spark, keys):
    rows = [(JAN, key, index) for index, key in enumerate(keys)]
    return (
        make_df(spark, "data date, cnpj_basico string, unit int", rows)
        .repartition(4)
        .checkpoint()
    )


def build_national_rows(count: int) -> dict:
    companies = [
        {"data": day, "cnpj_basico": str(n), "porte": str(day)}
        for n in range(count)
        for day in (JAN, JUN)
    ]
    return {
        COMPANIES_TABLE: companies,
        TAX_REGIMES_TABLE: [
            {"cnpj_basico": str(n), "opcao_mei": n} for n in range(0, count, 2)
        ],
    }


def enrich_with_plain_joins(establishments_df, sources):
    return add_tax_regime(
        add_company(establishments_df, sources.companies), sources.tax_regimes
    )


@pytest.mark.parametrize(
    ("max_blocks", "passing"),
    [(bloom.MAX_BLOCKS, 0.003), (80, 0.05)],
    ids=["sized", "half"],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_blocks, passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    filtered_df = BloomFilter(
        make_keys_df(spark, 5_000), ["cnpj_basico"], 5_000
    ).reduce(make_keys_df(spark, 105_000))
    match_counts = Counter(
        int(row.cnpj_basico) < 5_000 for row in filtered_df.collect()
    )
    assert match_counts[True] == 5_000
    assert match_counts[False] < passing * 100_000


@pytest.mark.parametrize(
    ("max_blocks", "words", "passing"), [(50, 4, 0.1), (25, 2, 0.32), (15, 1, 0.5)]
)
def test_undersized_filter_sets_fewer_bits_and_predicts_false_positive_rate(
    spark, monkeypatch, max_blocks, words, passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    filtered_df = BloomFilter(
        make_keys_df(spark, 5_000), ["cnpj_basico"], 5_000
    ).reduce(make_keys_df(spark, 55_000))
    match_counts = Counter(
        int(row.cnpj_basico) < 5_000 for row in filtered_df.collect()
    )
    shape = Shape.best_for(5_000)
    assert (shape.words, match_counts[True]) == (words, 5_000)
    assert match_counts[False] / 50_000 == pytest.approx(shape.passing(5_000), abs=0.02)
    assert (
        match_counts[False] / 50_000
        < passing
        < Shape(max_blocks, bloom.WORDS_PER_BLOCK).passing(5_000)
    )


def test_unselective_bloom_filter_is_skipped_and_join_stays_exact(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    df = make_keys_df(spark, 3_000)
    keys_df = make_keys_df(spark, 0, 3_000, 3)
    with recorded_jobs(spark) as jobs:
        assert BloomFilter(keys_df, ["cnpj_basico"], 1_000).reduce(df) is df
    assert jobs == []
    assert_same_rows(bloom_semi_join(df, keys_df), keys_df)


def test_bloom_filter_is_sized_by_distinct_companies_across_snapshots(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    sources = make_sources(spark, **build_national_rows(4_000))
    snapshot_col = date_add(lit(JAN), (col("id") / 100).cast("int")).alias("data")
    establishments_df = spark.range(4_000).select(
        snapshot_col, (col("id") % 100).cast("string").alias("cnpj_basico")
    )
    enriched_df = enrich(establishments_df, sources.companies, sources.tax_regimes)
    assert max(count_shuffled_rows(enriched_df, "opcao_mei")) < 70
    assert_same_rows(enriched_df, enrich_with_plain_joins(establishments_df, sources))


def test_semi_join_shuffles_few_unmatched_rows(spark):
    df = make_keys_df(spark, 50_000).withColumn("payload", rand(1))
    matched_df = semi_join(df, make_keys_df(spark, 0, 50_000, 50).checkpoint())
    (shuffled_count,) = count_shuffled_rows(matched_df, "payload")
    assert 1_000 <= shuffled_count < 1_200
    assert_same_rows(
        matched_df.select("cnpj_basico"), [(str(n),) for n in range(0, 50_000, 50)]
    )


@pytest.mark.parametrize(
    ("kind", "keys", "expected"),
    [
        ("string", ["7", "7", None], ["7"] * 300),
        ("long", [7], ["7"] * 300 + ["07"]),
        ("string", [], []),
    ],
    ids=["repeats and nulls", "another type", "no keys"],
)
def test_bloom_semi_join_matches_plain_semi_join_on_edge_case_keys(
    spark, kind, keys, expected
):
    df = make_df(
        spark, "key string", [(key,) for key in ["7"] * 300 + ["07", "8", None]]
    )
    matched_df = bloom_semi_join(
        df, make_df(spark, f"key {kind}", [(key,) for key in keys])
    )
    assert_same_rows(matched_df, [(key,) for key in expected])


def test_enrich_filters_unmatched_companies_at_scan_when_too_large_to_broadcast(spark):
    sources = make_sources(spark, **build_national_rows(4_000))
    establishments_df = create_establishments_df(
        spark, [*map(str, range(100)), "unknown", None]
    )
    enriched_df = enrich(establishments_df, sources.companies, sources.tax_regimes)
    assert (
        max(
            count_shuffled_rows(enriched_df, "porte")
            + count_shuffled_rows(enriched_df, "opcao_mei")
        )
        < 130
    )
    assert_same_rows(enriched_df, enrich_with_plain_joins(establishments_df, sources))


@pytest.mark.parametrize("chain", [[], ["4"] * 600], ids=["even", "with a chain"])
def test_enrich_shuffles_establishments_once(spark, chain):
    sources = make_sources(spark, **build_national_rows(60))
    establishments_df = create_establishments_df(
        spark, [*chain, *map(str, range(70)), None]
    )
    enriched_df = enrich(establishments_df, sources.companies, sources.tax_regimes)
    assert count_shuffled_rows(enriched_df, "unit") == [len(chain) + 71]
    assert_same_rows(enriched_df, enrich_with_plain_joins(establishments_df, sources))


@pytest.mark.parametrize(
    ("kind", "snapshots"), [("string", 2), ("string", 1), ("long", 2)]
)
def test_enrich_matches_plain_joins_on_null_and_duplicate_keys(
    spark, monkeypatch, kind, snapshots
):
    monkeypatch.setattr(enrichment, "MAX_COMPARED_SNAPSHOTS", snapshots)
    keys = [
        (JAN, "1"),
        (JAN, "1"),
        (JUN, "1"),
        (None, "1"),
        (JUN, "2"),
        (JAN, None),
        (None, None),
    ]
    companies = [
        {"data": day, "cnpj_basico": key, "porte": "1"}
        for day, key in keys
        if day != JUN
    ]
    sources = make_sources(
        spark,
        cnpj_empresas=companies,
        cnpj_simples=[{"cnpj_basico": "1", "opcao_mei": 1}] * 3,
    )
    establishments_df = make_df(
        spark, "data date, cnpj_basico string", keys
    ).withColumns(
        {
            "cnpj_basico": col("cnpj_basico").cast(kind),
            "porte": lit("own"),
            "_company_data": lit(0),
        }
    )
    enriched_df = enrich(establishments_df, sources.companies, sources.tax_regimes)
    expected = Counter()
    expected.update({(JAN, "1", 1): 12, (JUN, None, 1): 3, (None, None, 1): 3})
    expected.update([(JUN, None, None), (JAN, None, None), (None, None, None)])
    assert_same_rows(
        enriched_df.select("data", "porte", "opcao_mei"), list(expected.elements())
    )
    assert (
        enriched_df.schema == enrich_with_plain_joins(establishments_df, sources).schema
    )


def test_bucketed_tables_are_reused_without_shuffle_until_source_changes(
    spark, tmp_path
):
    source_dir = write_tables(tmp_path, **build_national_rows(300))
    bucket_root = tmp_path / "d'água e sal"
    establishments_df = create_establishments_df(
        spark, [*map(str, range(50)), "7", "unknown", None]
    )
    CompanyBuckets(spark, str(bucket_root)).refresh(Sources(spark, source_dir))
    written_paths = sorted(bucket_root.rglob("*"))
    for table in spark.sql("SHOW TABLES LIKE 'cnpj_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    enriched_df = (
        CompanyBuckets(spark, str(bucket_root))
        .refresh(Sources(spark, source_dir))
        .enrich(establishments_df)
    )
    assert sorted(bucket_root.rglob("*")) == written_paths
    exchanges = [
        node
        for node in get_executed_nodes(enriched_df)
        if node.nodeName() == "Exchange"
    ]
    assert len(exchanges) == 2
    assert all("unit" in node.schema().fieldNames() for node in exchanges)
    assert_same_rows(
        enriched_df,
        enrich_with_plain_joins(establishments_df, Sources(spark, source_dir)),
    )

    updated_sources = Sources(spark, write_tables(tmp_path, **build_national_rows(20)))
    enriched_df = (
        CompanyBuckets(spark, str(bucket_root))
        .refresh(updated_sources)
        .enrich(establishments_df)
    )
    assert enriched_df.filter("porte IS NOT NULL").count() == 21


def test_refresh_buckets_only_new_or_changed_snapshots(spark, tmp_path):
    rows_by_table = build_national_rows(30)
    buckets = CompanyBuckets(spark, str(tmp_path))
    rows_by_table[COMPANIES_TABLE] += [
        {"data": day, "cnpj_basico": "5"} for day in (JAN, JUN)
    ] * 150
    buckets.refresh(make_sources(spark, **rows_by_table))
    initial_partitions = set(tmp_path.glob("*/*/*/periodo=*"))

    rows_by_table[COMPANIES_TABLE] = [
        row if row["data"] == JAN else row | {"data": DEC}
        for row in rows_by_table[COMPANIES_TABLE]
    ]
    sources = make_sources(spark, **rows_by_table)
    for _ in range(2):
        buckets.refresh(sources)
    assert {
        path.name for path in set(tmp_path.glob("*/*/*/periodo=*")) - initial_partitions
    } == {f"periodo={DEC}"}
    assert len(list(tmp_path.glob("_company_buckets/*"))) == 2
    keys = [(day, key) for day in (JAN, JUN, DEC) for key in "45"]
    establishments_df = make_df(spark, "data date, cnpj_basico string", keys)
    assert_same_rows(
        buckets.enrich(establishments_df),
        enrich_with_plain_joins(establishments_df, sources),
    )


def test_empty_national_tables_produce_empty_buckets(spark, tmp_path):
    enriched_df = (
        CompanyBuckets(spark, str(tmp_path))
        .refresh(make_sources(spark))
        .enrich(create_establishments_df(spark, ["1"]))
    )
    assert_same_rows(enriched_df, [(JAN, "1", 0, *[None] * 12)])


def test_bucketed_join_splits_hot_keys_on_either_side(spark, tmp_path):
    rows_by_table = build_national_rows(30)
    rows_by_table[TAX_REGIMES_TABLE] += [
        {"cnpj_basico": "5", "opcao_mei": n} for n in range(400)
    ]
    sources = Sources(spark, write_tables(tmp_path, **rows_by_table))
    establishments_df = create_establishments_df(
        spark, ["4"] * 600 + [*map(str, range(40)), None]
    )
    enriched_df = (
        CompanyBuckets(spark, f"{tmp_path}/buckets")
        .refresh(sources)
        .enrich(establishments_df)
    )
    rows_with_partition = enriched_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows_with_partition],
        enrich_with_plain_joins(establishments_df, sources),
    )
    assert all(
        len({row.task for row in rows_with_partition if row.cnpj_basico == hot_key}) > 1
        for hot_key in "45"
    )
