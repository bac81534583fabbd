"""Cluster scalability tests: scan pruning, hot key salting and the shared checkpoint directory."""

import re
import shutil
import zlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from recorte import workspace
from recorte.datasets import EMPLOYMENT_LINKS, MOVEMENTS
from recorte.errors import SettingsError
from recorte.jobs.extract import read_cell_records, extract_dataset
from recorte.labour import queries as labour
from recorte.models import closure
from recorte.models import queries as models
from recorte.operators import sampling, skew
from recorte.operators.cohort import Cohort
from recorte.operators.enrichment import add_company, add_tax_regime, enrich
from recorte.registry import queries as registry
from recorte.settings import Settings
from recorte.sinks.store import Store
from recorte.sources.tables import Sources
from recorte.stores import queries as stores
from recorte.streaming.job import read_file_stream
from recorte.streaming.movements import MovementExtract
from tests.comparison import assert_same_rows
from tests.tables import JAN, A, B, make_df, make_sources


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_plans(session_option):
    session_option("spark.sql.maxMetadataStringLength", 10_000)


def test_period_and_municipality_filters_are_pushed_down(spark, tmp_path):
    rows = [{"ano": 2023, "mes": month, "id_municipio": A} for month in (1, 2, 3)]
    make_df(spark, MOVEMENTS.table, rows).write.partitionBy("ano", "mes").parquet(
        f"{tmp_path}/{MOVEMENTS.table}.parquet"
    )
    cohort = Cohort.from_codes(spark, [A, B])
    plan = get_final_plan(
        read_cell_records(
            Sources(spark, str(tmp_path)), cohort, MOVEMENTS, ["2023-01", "2023-03"]
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ano#\d+ = 2023[^]]*mes#\d+ IN \(1,3\)", plan
    )
    assert f"In(id_municipio, [{A},{B}])" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(("years", "batch_size"), [(1, 8), (6, 1)])
def test_extract_scan_count_is_independent_of_cell_count(
    spark, tmp_path, years, batch_size
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    codes = [f"350000{digit}" for digit in range(8)]
    links = make_df(
        spark,
        "ano int, id_municipio string",
        [(2020 + n, code) for n in range(years) for code in codes],
    )
    sources = Sources(
        spark,
        locations={
            EMPLOYMENT_LINKS.table: links.coalesce(1).mapInArrow(
                count_scan, links.schema
            )
        },
    )
    extract_args = (
        sources,
        Cohort.from_codes(spark, codes, batch_size),
        Store(spark, str(tmp_path)),
        Settings(),
        EMPLOYMENT_LINKS,
    )
    extract_dataset(*extract_args)
    assert scan_count.value == 3
    extract_dataset(*extract_args)
    assert scan_count.value == 4


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            labour.pay_inequality,
            {"ano", "id_municipio", "vinculo_ativo_3112", "valor_remuneracao_media"},
        ),
        (
            labour.monthly_job_balance,
            {"ano", "mes", "id_municipio", "saldo_movimentacao"},
        ),
        (
            labour.jobs_by_workplace,
            {"ano", "id_municipio", "id_municipio_trabalho", "vinculo_ativo_3112"},
        ),
        (
            registry.registry_snapshot_changes,
            {"data", "cnpj", "id_municipio", "situacao_cadastral"},
        ),
        (stores.misnamed_file_gate, {"id_acervo", "arquivo"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, tables, query, columns):
    plan = get_final_plan(query(spark, tables))
    (schema,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert "Python" not in plan


@pytest.mark.parametrize("chain", ["chain", None])
def test_enrich_spreads_hot_establishment_key_across_tasks(spark, small_tasks, chain):
    company_key = (
        when(col("id") % 3 > 0, chain)
        .otherwise(col("id").cast("string"))
        .alias("cnpj_basico")
    )
    establishments = spark.range(9_000, numPartitions=8).select(
        lit(JAN).alias("data"), company_key
    )
    lookups = make_sources(
        spark,
        cnpj_empresas=[
            {"data": JAN, "cnpj_basico": key, "porte": "5"} for key in (chain, "3")
        ],
        cnpj_simples=[{"cnpj_basico": chain, "opcao_mei": flag} for flag in (0, 1)],
    )
    enriched = enrich(establishments, lookups.companies, lookups.tax_regimes)
    assert_same_rows(
        enriched,
        add_tax_regime(
            add_company(establishments, lookups.companies), lookups.tax_regimes
        ),
    )
    rows_with_task = enriched.select(
        "cnpj_basico", "porte", "opcao_mei", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows_with_task if row.cnpj_basico == chain}) > 1


def test_large_cell_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path, small_tasks
):
    links = spark.range(80_000, numPartitions=8).select(
        lit(2020).alias("ano"), lit(A).alias("id_municipio")
    )
    sources = Sources(spark, locations={EMPLOYMENT_LINKS.table: links})
    store = Store(spark, str(tmp_path))
    extract_dataset(
        sources, Cohort.from_codes(spark, [A]), store, Settings(), EMPLOYMENT_LINKS
    )
    (cell,) = store.cells().collect()
    assert cell.linhas == 80_000
    assert cell.files > 1


@pytest.mark.parametrize("table", ["cnpj_empresas", "cnpj_simples"])
def test_enrich_spreads_hot_lookup_key_across_tasks(spark, small_tasks, table):
    column = "natureza_juridica" if table == "cnpj_empresas" else "opcao_mei"
    value = "1" if table == "cnpj_empresas" else 1
    rows = [
        {"cnpj_basico": str(n) if n % 3 else "hot", column: value} for n in range(900)
    ]
    sources = make_sources(
        spark,
        cnpj_estabelecimentos=[
            {"data": JAN, "cnpj_basico": key}
            for key in ("hot", "hot", "1", "none", None)
        ],
        **{
            table: (
                [row | {"data": JAN} for row in rows]
                if table == "cnpj_empresas"
                else rows
            )
        },
    )
    sources = sources.replacing(table, sources.table(table).repartition(8).checkpoint())
    enriched = enrich(sources.establishments, sources.companies, sources.tax_regimes)
    rows_with_task = enriched.select(
        "cnpj_basico", col(column).isNotNull(), spark_partition_id()
    ).collect()
    expected = {
        ("hot", True): 600,
        ("1", True): 1,
        ("none", False): 1,
        (None, False): 1,
    }
    assert Counter(row[:2] for row in rows_with_task) == expected
    assert len({task for key, _, task in rows_with_task if key == "hot"}) > 1


@pytest.fixture(scope="module")
def chain_tables(tables, tmp_path_factory) -> str:
    """Write skewed registry tables in which a third of the establishments share one company key and trade name."""
    folder = tmp_path_factory.mktemp("chain")
    for name in ("cnpj_empresas", "cnpj_simples"):
        shutil.copy(f"{tables}/{name}.parquet", folder)
    table = pq.read_table(f"{tables}/cnpj_estabelecimentos.parquet")
    chain_values = {
        "cnpj_basico": table["cnpj_basico"][0].as_py(),
        "nome_fantasia": "Padaria da Rede",
    }
    rows = [
        row if zlib.crc32(str(row["cnpj"]).encode()) % 3 else row | chain_values
        for row in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema),
        folder / "cnpj_estabelecimentos.parquet",
    )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [registry.municipal_command_rank, models.closure_risk, models.activity_from_name],
)
def test_salting_splits_hot_key_without_changing_query_results(
    spark, chain_tables, query, request, monkeypatch
):
    expected = query(spark, chain_tables).toArrow()
    hottest_key_task_counts = []
    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 20)
    original_join = skew.salted_join

    def spy_salted_join(left, right, key, how, is_hot):
        joined = original_join(left, right, key, how, is_hot)
        if is_hot is not None:
            hot_rows = joined.withColumn("task", spark_partition_id()).filter(is_hot)
            key_stats = hot_rows.groupBy(*key).agg(
                count("*").alias("rows"), count_distinct("task").alias("tasks")
            )
            hottest_key_task_counts.append(
                key_stats.orderBy(desc("rows")).first().tasks
            )
        return joined

    for module in (skew, closure):
        monkeypatch.setattr(module, "salted_join", spy_salted_join)
    assert_same_rows(query(spark, chain_tables), expected, tolerance=1e-6)
    assert min(hottest_key_task_counts) > 1


def test_large_streamed_cell_is_written_by_multiple_tasks(spark, tmp_path, small_tasks):
    movements = spark.range(9_000, numPartitions=8).selectExpr(
        "2024 AS ano", "if(id % 3 = 0, 1, 2 + id % 10) AS mes"
    )
    movements = movements.withColumn("id_municipio", lit(A))
    movements.write.parquet(f"{tmp_path}/landing")
    stream = read_file_stream(spark, f"{tmp_path}/landing", movements.schema)
    job = MovementExtract(stream, f"{tmp_path}/store", Cohort.from_codes(spark, [A]))
    job.catch_up()
    assert_same_rows(job.result().select(*movements.columns), movements)
    assert job.cells.cells().filter("periodo = '2024-01'").first().files > 1


def test_extract_spark_job_count_is_bounded(spark, tables, tmp_path):
    sources = Sources(spark, tables)
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        cohort = Cohort.from_list(sources.municipalities)
        extract_dataset(
            sources,
            cohort,
            Store(spark, str(tmp_path)),
            Settings(estimate=False),
            MOVEMENTS,
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(tmp_path.name)) <= 20


def test_tax_rows_are_not_exploded_per_snapshot(spark, tables):
    assert "Generate" not in get_final_plan(
        registry.tax_regime_at_snapshot(spark, tables)
    )


def test_sampling_shuffles_payload_columns_only_for_sampled_rows(
    spark, tables, monkeypatch
):
    def spy_materialize(df):
        sampling_plans.append(get_final_plan(df))
        return workspace.materialize(df)

    sampling_plans = []
    monkeypatch.setattr(sampling, "materialize", spy_materialize)
    fetch_plan = get_final_plan(labour.stratified_link_sample(spark, tables))
    assert not re.search(
        r"(Exchange|Aggregate).*(cbo_2002|row#)", "".join(sampling_plans)
    )
    assert fetch_plan.rindex("Exchange hashpartitioning") < fetch_plan.index(
        "BroadcastHashJoin"
    )


def test_lookup_is_broadcast_only_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    for value_expr, expect_broadcast in ("'x'", True), (
        "array(named_struct('text', repeat('x', 600)))",
        False,
    ):
        lookup = workspace.prepare_lookup(
            spark.range(2).selectExpr("id", f"{value_expr} AS value")
        )
        assert (
            "Broadcast" in get_final_plan(spark.range(99).join(lookup, "id"))
        ) == expect_broadcast


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    plans = [
        get_final_plan(
            spark.range(99).join(workspace.prepare_lookup(spark.range(num_rows)), "id")
        )
        for num_rows in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_intermediate_results_use_configured_checkpoint_dir(
    spark, tmp_path, session_option
):
    session_option("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session_option("spark.checkpoint.dir", str(tmp_path))
    materialized = workspace.materialize(spark.range(3))
    assert list(tmp_path.rglob("part-*"))
    assert workspace.new_scratch_path(spark, "store").startswith(str(tmp_path))
    assert materialized.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
