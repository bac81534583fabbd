"""Data skipping tests: sorted cells, metadata-only period listing, mirrors and zone map estimates."""

import itertools
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, nullif

from recorte.cli import main
from recorte.datasets import EMPLOYERS, EMPLOYMENT_LINKS, MOVEMENTS, REGISTRY
from recorte.errors import StoreError
from recorte.jobs.extract import read_cell_records, extract_dataset
from recorte.jobs.project import Project
from recorte.operators import zones
from recorte.operators.cohort import Cohort
from recorte.operators.fingerprints import compute_period_fingerprints, row_digest
from recorte.operators.periods import collect_time_axis
from recorte.plans.queries import batch_read_estimates
from recorte.plans.sizing import estimate_cell_reads, estimate_bytes
from recorte.settings import Settings
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import WRITE_OPTIONS
from recorte.sinks.store import Store
from recorte.sources.mirror import TABLE_LAYOUTS, Mirror
from recorte.sources.tables import COMPANIES_TABLE, Sources
from tests.comparison import assert_same_rows
from tests.plans import recorded_jobs, recorded_shuffles, count_scanned_rows
from tests.tables import JAN, A, B, C, D, make_df, make_partial_rows, make_sources

MUNICIPALITY_CODES = [str(3_500_000 + 2 * number) for number in range(200)]


def corrupt_data_pages(path) -> None:
    """Overwrite everything between a Parquet file's leading magic bytes and its footer, making all records unreadable."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


def nulls_first(key: str | None) -> tuple:
    return key is not None, key


def test_single_municipality_read_skips_most_of_nationwide_store(spark, tmp_path):
    code_col = (3_500_000 + 2 * (col("id") % 200)).cast("string").alias("id_municipio")
    links = spark.range(200_000, numPartitions=1).select(
        lit(2020).alias("ano"), code_col, "id"
    )
    store = Store(spark, str(tmp_path))
    cohort = Cohort.from_codes(spark, MUNICIPALITY_CODES, 100)
    extract_dataset(
        Sources(spark, locations={EMPLOYMENT_LINKS.table: links}),
        cohort,
        store,
        Settings(estimate=False),
        EMPLOYMENT_LINKS,
    )

    municipality_df = store.read(
        EMPLOYMENT_LINKS,
        municipalities=Cohort.from_codes(spark, [MUNICIPALITY_CODES[137]]),
    )
    assert_same_rows(
        municipality_df.select("id"), [(number,) for number in range(137, 200_000, 200)]
    )
    assert count_scanned_rows(municipality_df) <= 0.03 * 200_000
    (path,) = tmp_path.glob("dados/processado/**/lote=2/*.parquet")
    probe_sql = "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'id_municipio', ?)"
    excluded = [
        duckdb.execute(probe_sql, [str(path), code]).fetchone()[0]
        for code in ("3500274", "3500275")
    ]
    assert excluded == [False, True]


def test_partitioned_source_lists_periods_from_metadata_only(spark, tmp_path):
    source_dir = tmp_path / f"{MOVEMENTS.table}.parquet"
    rows = make_partial_rows(
        "ano mes sigla_uf id_municipio",
        (2023, 1, "SP", A),
        (2023, 11, None, A),
        (2024, None, "SP", A),
    )
    make_df(spark, MOVEMENTS.table, rows).write.partitionBy(
        "ano", "mes", "sigla_uf"
    ).parquet(str(source_dir))
    (source_dir / "ano=2025/mes=1/sigla_uf=SP").mkdir(parents=True)
    (source_dir / "ano=2025/mes=2/sigla_uf=SP").mkdir(parents=True)
    empty_table = pq.read_schema(next(source_dir.rglob("*.parquet"))).empty_table()
    pq.write_table(empty_table, source_dir / "ano=2025/mes=2/sigla_uf=SP/empty.parquet")
    extract_args = (
        Cohort.from_codes(spark, [A]),
        Store(spark, f"{tmp_path}/store"),
        Settings(),
        MOVEMENTS,
    )
    assert extract_dataset(Sources(spark, str(tmp_path)), *extract_args) is not None

    for path in [*source_dir.rglob("*.crc")]:
        path.unlink()
    for path in source_dir.rglob("part-*.parquet"):
        corrupt_data_pages(path)
    assert collect_time_axis(
        Sources(spark, str(tmp_path)).calendar(MOVEMENTS), MOVEMENTS
    ) == ["2023-01", "2023-11"]
    assert extract_dataset(Sources(spark, str(tmp_path)), *extract_args) is None


def test_lists_snapshots_of_partitioned_orc_source(spark, tmp_path):
    make_df(spark, REGISTRY.table, [{"data": JAN}, {"data": None}]).write.partitionBy(
        "data"
    ).orc(f"{tmp_path}/orc")
    sources = Sources(
        spark, locations={REGISTRY.table: {"format": "orc", "path": f"{tmp_path}/orc"}}
    )
    assert sources.listed_periods(REGISTRY) == [str(JAN)]


@pytest.fixture(scope="module")
def mirror(spark, rough_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("mirror")
    assert main(["mirror", rough_tables, str(root)]) == 0
    return root, Mirror(spark, str(root)), Sources(spark, rough_tables)


def test_mirror_contains_all_rows_sorted_by_key(mirror):
    root, mirror, sources = mirror
    for table, (_, key) in TABLE_LAYOUTS.items():
        assert mirror.read(table).schema == sources.table(table).schema
        assert_same_rows(mirror.read(table), sources.table(table))
        for path in root.glob(f"*/{table}/*/*.parquet"):
            keys = [
                (value is not None, value)
                for value in pq.ParquetFile(path).read([key])[key].to_pylist()
            ]
            assert keys == sorted(keys)


def test_mirror_lists_periods_without_spark_jobs_and_prunes_files_by_key(spark, mirror):
    _, mirror, sources = mirror
    with recorded_jobs(spark) as jobs:
        periods = mirror.periods(COMPANIES_TABLE)
    assert (jobs, periods) == ([], collect_time_axis(sources.companies, REGISTRY))
    early_snapshots = sources.companies.filter(REGISTRY.grain.among(periods[:2]))
    key = early_snapshots.filter("length(cnpj_basico) = 8").first().cnpj_basico
    result = mirror.read(COMPANIES_TABLE, periods[:2], [key])
    assert_same_rows(result, early_snapshots.filter(col("cnpj_basico") == key))
    assert len(result.inputFiles()) == 2
    assert mirror.read(COMPANIES_TABLE, keys=["\U0001f600"]).inputFiles() == []


def test_extract_from_mirror_and_buckets_matches_source(spark, mirror, tmp_path):
    root, _, sources = mirror
    cohort = Cohort.from_list(sources.municipalities)
    (tmp_path / "config.json").write_text(
        f'{{"pasta_empresas": "{tmp_path}/buckets", "snapshot_final": "2023"}}'
    )
    project = Project.load(spark, str(tmp_path), str(root), cohort.pushed_codes)
    project.run("cnpj")
    labels = [
        label
        for label in collect_time_axis(sources.establishments, REGISTRY)
        if label < "2023"
    ]
    stored = project.store.read(REGISTRY)
    assert_same_rows(
        stored,
        read_cell_records(sources, cohort, REGISTRY, labels).select(*stored.columns),
    )
    assert (tmp_path / "buckets").exists()


def test_unpublished_mirror_is_treated_as_missing(spark, tmp_path, monkeypatch):
    links = make_df(spark, "ano int, id_municipio long, periodo int", [(1, 2, 3)])
    sources = make_sources(spark).replacing(EMPLOYMENT_LINKS.table, links)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EditionStore, "publish", lambda *_: 1 / 0)
        Mirror.update(sources, str(tmp_path))
    with pytest.raises(StoreError, match="no mirror"):
        Mirror(spark, str(tmp_path))
    mirror = Mirror.update(sources, str(tmp_path))
    assert_same_rows(
        mirror.catalogue(),
        [(EMPLOYMENT_LINKS.table, "1", 1, 1, 0, "0000002", "0000002")],
    )
    assert_same_rows(mirror.read(EMPLOYMENT_LINKS.table, ["1"]), [(1, 2, 3)])
    assert (
        mirror.periods(COMPANIES_TABLE) == mirror.read(COMPANIES_TABLE).collect() == []
    )


def test_mirror_update_copies_only_changed_periods_and_isolates_open_readers(
    spark, tmp_path
):
    def update_mirror(*rows: tuple) -> Mirror:
        sources = make_sources(
            spark,
            rais_vinculos=make_partial_rows("ano id_municipio", *rows),
            cnpj_simples=[{}],
        )
        return Mirror.update(sources, str(tmp_path), block_rows=1)

    old_rows = [(None, A), (2019, A), (2020, B), (2021, A)]
    new_rows = [(None, A), (2020, B), (2021, A), (2021, C), (2022, D)]
    old_mirror = update_mirror(*old_rows)
    old_partitions = set(tmp_path.glob("*/*/periodo=*"))
    new_mirror = update_mirror(*new_rows)
    assert {
        path.name for path in set(tmp_path.glob("*/*/periodo=*")) - old_partitions
    } == {"periodo=2021", "periodo=2022"}
    for mirror, rows in (old_mirror, old_rows), (new_mirror, new_rows):
        assert_same_rows(
            mirror.read(EMPLOYMENT_LINKS.table).select("ano", "id_municipio"), rows
        )
        assert_same_rows(
            mirror.catalogue().select(col("periodo").cast("int"), "min_key"),
            [*rows, (None, None)],
        )
    assert new_mirror.periods(EMPLOYMENT_LINKS.table) == ["2020", "2021", "2022"]
    assert_same_rows(
        new_mirror.read(EMPLOYMENT_LINKS.table, keys=[A]).select("ano"),
        [(None,), (2021,)],
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_period_is_split_into_bounded_ranges_and_catalogue_spans_them(
    spark, tmp_path, monkeypatch, block_rows
):
    monkeypatch.setattr("recorte.sinks.ranges.MAX_RANGE_ROWS", 100)
    monkeypatch.setitem(WRITE_OPTIONS, "maxRecordsPerFile", 90)
    keys = (
        [None] * 230
        + [""] * 3
        + [MUNICIPALITY_CODES[50]] * 350
        + MUNICIPALITY_CODES
        + ["\x00", "\x02", "é", "\uffff", "\U0001f600"]
    )
    random.Random(3).shuffle(keys)
    keys_by_year = {2020: keys, 202: keys[:120], None: keys[:5]}
    rows = [
        (year, key, 1) for year, year_keys in keys_by_year.items() for key in year_keys
    ]
    links = make_df(
        spark, "ano int, id_municipio string, _range int", rows
    ).repartition(12)
    mirror = Mirror.update(
        make_sources(spark).replacing(EMPLOYMENT_LINKS.table, links),
        str(tmp_path),
        block_rows,
    )
    assert_same_rows(mirror.read(EMPLOYMENT_LINKS.table), rows)

    def get_key_bounds(values: list) -> tuple:
        non_null_keys = [key for key in values if key is not None]
        return min(non_null_keys, default=None), max(non_null_keys, default=None)

    expected_blocks = [
        (
            EMPLOYMENT_LINKS.table,
            year and str(year),
            number,
            len(block),
            block.count(None),
            *get_key_bounds(block),
        )
        for year, year_keys in keys_by_year.items()
        for number, block in enumerate(
            itertools.batched(sorted(year_keys, key=nulls_first), block_rows), start=1
        )
    ]
    assert_same_rows(mirror.catalogue(), expected_blocks)
    parts = mirror.parts().filter("periodo = '2020'").orderBy("arquivo").collect()
    keys_per_part = [
        pq.ParquetFile(tmp_path / part.arquivo).read()["id_municipio"].to_pylist()
        for part in parts
    ]
    assert [(part.linhas, part.min_key, part.max_key) for part in parts] == [
        (len(part_keys), *get_key_bounds(part_keys)) for part_keys in keys_per_part
    ]
    assert list(itertools.chain(*keys_per_part)) == sorted(keys, key=nulls_first)
    parts_by_task = itertools.groupby(
        parts, lambda part: part.arquivo.rpartition(".c")[0]
    )
    assert (
        max(sum(part.linhas for part in task_parts) for _, task_parts in parts_by_task)
        <= 200
    )


def test_mirror_update_shuffles_rows_once_without_reshuffling_keys(spark, tmp_path):
    key = lpad((col("id") * 7_919 % 60_000).cast("string"), 8, "0").alias("cnpj_basico")
    sources = make_sources(spark).replacing(
        COMPANIES_TABLE, spark.range(60_000).select(lit(JAN).alias("data"), key)
    )
    with recorded_shuffles(spark) as shuffled_row_counts:
        mirror = Mirror.update(sources, str(tmp_path))
    assert 60_000 <= sum(shuffled_row_counts) <= 1.1 * 60_000
    expected_blocks = [
        (number + 1, 500, f"{500 * number:08d}", f"{500 * number + 499:08d}")
        for number in range(120)
    ]
    assert_same_rows(
        mirror.catalogue().select("block", "linhas", "min_key", "max_key"),
        expected_blocks,
    )


def test_period_fingerprint_is_exact_sum_of_row_digests(spark):
    df = spark.range(1_000).select(
        nullif(col("id") % 7 / 2, lit(3.0)).alias("ano"), "id"
    )
    year = EMPLOYMENT_LINKS.grain.label()
    totals = df.groupBy(year).agg(F.count("*"), F.sum(row_digest(df))).collect()
    assert compute_period_fingerprints(df, year, ["ano"]) == {
        label: [count, int(total)] for label, count, total in totals
    }
    assert compute_period_fingerprints(df.filter("id < 0"), lit("all"), []) == {}


def test_zone_map_splits_hot_and_null_keys_into_blocks(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(zones, "BLOCKS_PER_ARRAY", 2)
    counts = [
        (None, None, 4),
        (None, "b", 6),
        (None, "b", 5),
        (None, "", 1),
        (None, "c", 1),
        ("x", "a", 3),
    ]
    zone_map = zones.build_zone_map(
        make_df(spark, "periodo string, key string, linhas long", counts),
        ["periodo"],
        3,
    )
    expected_blocks = [
        (1, 3, 3, None, None),
        (2, 3, 1, "", "b"),
        *((n, 3, 0, "b", "b") for n in (3, 4, 5)),
        (6, 2, 0, "b", "c"),
    ]
    assert_same_rows(
        zone_map,
        [*((None, *block) for block in expected_blocks), ("x", 1, 3, 0, "a", "a")],
    )


def test_range_join_matches_brute_force(spark):
    rng = random.Random(5)
    keys = list({"".join(rng.choices("01é", k=rng.randint(0, 11))) for _ in range(300)})
    ranges = [
        (None, None),
        *(tuple(sorted(rng.choices(keys, k=2))) for _ in range(100)),
    ]
    ranges += itertools.pairwise(sorted(keys))
    keys_df = make_df(spark, "key string", zip(keys))
    result = zones.range_join_zones(
        make_df(spark, "min_key string, max_key string", ranges), keys_df
    )
    expected = [
        (low, high, key)
        for low, high in ranges[1:]
        for key in keys
        if low <= key <= high
    ]
    assert_same_rows(result.select("min_key", "max_key", "key"), expected)


def test_read_estimate_matches_scanned_row_groups(spark, tmp_path):
    path = tmp_path / f"{EMPLOYMENT_LINKS.table}.parquet"
    pq.write_table(
        pa.table(
            {"ano": [2020] * 6_000, "id_municipio": sorted(MUNICIPALITY_CODES * 30)}
        ),
        path,
        row_group_size=100,
    )
    sources = Sources(spark, str(tmp_path))
    cohort = Cohort.from_codes(
        spark,
        [
            MUNICIPALITY_CODES[0],
            MUNICIPALITY_CODES[1],
            MUNICIPALITY_CODES[3],
            MUNICIPALITY_CODES[150],
            "9999999",
        ],
        2,
    )
    estimated = estimate_cell_reads(sources, EMPLOYMENT_LINKS, ["2020"], cohort).select(
        "lote", "row_groups", "linhas"
    )
    assert_same_rows(estimated, [(1, 1, 100), (2, 3, 300)])
    assert (
        count_scanned_rows(
            Cohort.from_codes(
                spark, [MUNICIPALITY_CODES[3], MUNICIPALITY_CODES[150]]
            ).restrict(sources.links)
        )
        == 300
    )
    assert estimate_bytes(sources, EMPLOYMENT_LINKS, ["2020"], cohort) == pytest.approx(
        path.stat().st_size * 3 / 60, rel=0.1
    )
    project = Project(
        sources.replacing(EMPLOYERS.table, str(path)),
        cohort,
        Store(spark, str(tmp_path)),
        Settings(),
    )
    assert_same_rows(
        project.estimate("rais").filter("lote = 2").select("row_groups", "linhas"),
        [(3, 300)] * 2,
    )


def test_batch_estimate_counts_blocks_overlapping_its_codes(lake):
    links = (
        [(2020, None)] * 500
        + [(2020, A)] * 700
        + [(2020, C)] * 300
        + [(2020, D)] * 100
        + [(2021, D)]
    )
    sizes = [
        (EMPLOYMENT_LINKS.table, "2020", 2**62),
        (EMPLOYMENT_LINKS.table, "2021", None),
        (REGISTRY.table, str(JAN), 100),
    ]
    stores = make_partial_rows(
        "id_acervo lista_municipios lote_tamanho ano_final",
        (1, [A, C, B], 2, 2020),
        (2, [A], 1, None),
    )
    result = batch_read_estimates(
        *lake(
            rais_vinculos=make_partial_rows("ano id_municipio", *links),
            cnpj_estabelecimentos=[{"data": JAN, "id_municipio": C}],
            fonte_blocos=[
                *sizes,
                (COMPANIES_TABLE, str(JAN), 20),
                ("cnpj_simples", None, 3),
            ],
            acervos=stores,
        )
    )
    assert_same_rows(
        result,
        [
            (1, "vinculos", 1, 1, 2, 1000, 2**62 * 1000 // 1600),
            (1, "vinculos", 2, 1, 1, 500, 2**62 * 500 // 1600),
            (1, "snapshot", None, 1, 1, 1, 123),
            (2, "vinculos", 1, 2, 2, 1000, None),
            (2, "snapshot", None, 1, 0, 0, 23),
        ],
    )
