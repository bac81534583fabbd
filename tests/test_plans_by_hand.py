"""Tests for the planning jobs on a small set of stores with hand-computed expected results."""

import pytest

from recorte.datasets import EMPLOYMENT_LINKS, REGISTRY
from recorte.plans import queries
from tests.comparison import assert_same_rows
from tests.tables import JAN, JUN, A, B, C, write_tables, make_partial_rows

HUNDRED_MUNICIPALITY_CODES = [f"29{number:05d}" for number in range(99)] + [A]
ANNUAL_ONLY_CONFIG = {
    "competencia_final": "2023",
    "snapshot_inicial": "2024",
    "snapshot_final": "2023",
}
STORE_CONFIGS = [
    {
        "id_acervo": 1,
        "lista_municipios": [A, f" {B}", A, None, C],
        "lote_tamanho": 2,
        "competencia_inicial": "",
    },
    {
        "id_acervo": 2,
        "lista_municipios": [A],
        "validacao_municipios": " Strict",
        "sobrescrever": True,
    },
    {
        "id_acervo": 3,
        "lista_municipios": HUNDRED_MUNICIPALITY_CODES,
        "lote_tamanho": 1,
        "validacao_municipios": "off",
    }
    | {"ano_inicial": 2021, **ANNUAL_ONLY_CONFIG},
    {
        "id_acervo": 4,
        "lista_municipios": ["12"],
        "ano_final": 2020,
        **ANNUAL_ONLY_CONFIG,
    },
]
STORE_FILES = [
    (1, f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote01_2020.parquet"),
    (1, f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote02_2020.parquet.tmp"),
    (1, f"{REGISTRY.folder}/cnpj_lote01_{JAN}.parquet"),
    (1, f"{REGISTRY.folder}/cnpj_lote01_{JUN}.parquet"),
    (1, f"{REGISTRY.folder}/cnpj_lote02_{JUN}.parquet"),
    (2, f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote01_2020.parquet"),
    *(
        (3, f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote{batch:02d}_2022.parquet")
        for batch in range(1, 100)
    ),
]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    links = [
        (2020, A),
        (2020, A),
        (2020, B),
        (2020, None),
        (2022, A),
        (2022, f"{C} "),
        (None, C),
    ]
    blocks = [
        (EMPLOYMENT_LINKS.table, "2020", 2**26),
        (EMPLOYMENT_LINKS.table, "2021", 5),
        ("caged_movimentacao", "2023-01", None),
    ]
    blocks += [
        (REGISTRY.table, str(JAN), 2**30),
        ("cnpj_empresas", str(JAN), 2**29),
        ("cnpj_simples", None, 2**28),
    ]
    return spark, write_tables(
        tmp_path_factory.mktemp("fleet"),
        acervos=STORE_CONFIGS,
        arquivos=make_partial_rows("id_acervo arquivo", *STORE_FILES),
        fonte_blocos=blocks,
        rais_vinculos=make_partial_rows("ano id_municipio", *links),
        caged_movimentacao=make_partial_rows(
            "ano mes id_municipio", (2023, 1, A), (2023, 10, B), (2023, None, C)
        ),
        cnpj_estabelecimentos=make_partial_rows(
            "data id_municipio", (JAN, A), (JAN, C), (JUN, B)
        ),
    )


def test_source_periods_does_not_fill_gaps(fleet):
    assert_same_rows(
        queries.source_periods(*fleet),
        [
            ("vinculos", "2020", 1, 4, 2),
            ("vinculos", "2022", 2, 2, 2),
            ("movimentacao", "2023-01", 1, 1, 1),
            ("movimentacao", "2023-10", 2, 1, 1),
            ("snapshot", str(JAN), 1, 2, 2),
            ("snapshot", str(JUN), 2, 1, 1),
        ],
    )


def test_coverage_status_depends_on_validation_mode(fleet):
    assert_same_rows(
        queries.coverage_gate(*fleet),
        [
            (1, "vinculos", 4, 4, 3, 3, "warn"),
            (1, "movimentacao", 4, 2, 4, 4, "warn"),
            (1, "snapshot", 4, 3, 3, 3, "warn"),
            (2, "vinculos", 2, 3, 0, 0, "pass"),
            (2, "movimentacao", 2, 1, 1, 1, "fail"),
            (2, "snapshot", 2, 1, 1, 1, "fail"),
            (3, "vinculos", 100, 1, 0, 0, "unchecked"),
        ],
    )


def test_truncated_and_reversed_bounds_select_no_periods_even_in_invalid_store(fleet):
    assert_same_rows(
        queries.selected_periods(*fleet).filter(
            "id_acervo IN (1, 4) AND tipo <> 'estabelecimentos'"
        ),
        [
            (1, "vinculos", 2, "2020", "2022", False),
            (1, "movimentacao", 2, "2023-01", "2023-10", False),
            (1, "snapshot", 2, str(JAN), str(JUN), False),
            (4, "vinculos", 1, "2020", "2020", False),
            (4, "movimentacao", 0, None, None, True),
            (4, "snapshot", 0, None, None, True),
        ],
    )


def test_partition_grid_covers_every_batch_and_selected_period(fleet):
    grid_df = queries.partition_grid(*fleet)
    assert_same_rows(grid_df.groupBy("id_acervo").count(), [(1, 12), (2, 6), (3, 100)])
    monthly_df = grid_df.filter("id_acervo = 1 AND periodo = '2023-10'").select(
        "lote", "arquivo"
    )
    assert_same_rows(
        monthly_df,
        [
            (n, f"dados/processado/caged/novo_caged_lote0{n}_2023_10.parquet")
            for n in (1, 2)
        ],
    )


def test_cell_is_pending_when_exact_file_is_missing_or_overwrite_is_enabled(fleet):
    cells = [
        (1, 1, 2022, False),
        (1, 2, 2020, False),
        (1, 2, 2022, False),
        (2, 1, 2020, True),
        (2, 1, 2022, False),
    ]
    assert_same_rows(
        queries.pending_cells(*fleet).filter("tipo = 'vinculos'").drop("tipo"),
        [
            (
                store_id,
                batch,
                str(year),
                f"{EMPLOYMENT_LINKS.folder}/rais_vinculos_lote{batch:02d}_{year}.parquet",
                file_exists,
            )
            for store_id, batch, year, file_exists in [*cells, (3, 100, 2022, False)]
        ],
    )


def test_pending_snapshot_counts_whole_cohort_and_is_flagged_when_empty(fleet):
    expected = [
        (1, str(JAN), 1, 2, False),
        (2, str(JAN), 1, 1, False),
        (2, str(JUN), 1, 0, True),
    ]
    assert_same_rows(queries.pending_snapshots(*fleet), expected)


def test_scan_bytes_propagates_null_sizes_and_counts_tax_blocks_per_snapshot(fleet):
    assert_same_rows(
        queries.scan_bytes_by_period(*fleet).drop("tipo"),
        [
            ("2020", 2**26, "0.062 GB", 2**26),
            ("2022", 0, "0.000 GB", 2**26),
            ("2023-01", None, "indisponível", None),
            ("2023-10", 0, "0.000 GB", None),
            (str(JAN), 7 * 2**28, "1.750 GB", 7 * 2**28),
            (str(JUN), 2**28, "0.250 GB", 8 * 2**28),
        ],
    )


def test_extract_summary_counts_each_snapshot_and_block_once(fleet):
    assert_same_rows(
        queries.extract_summary(*fleet).filter("id_acervo <> 2"),
        [
            (1, "RAIS vinculos", 2, 2, 4, 4, 2**26, "0.062 GB"),
            (1, "Novo CAGED", 2, 2, 4, 4, None, "indisponível"),
            (1, "CNPJ", 2, 2, 2, 4, 7 * 2**28, "1.750 GB"),
            (3, "RAIS vinculos", 1, 100, 100, 100, 0, "0.000 GB"),
        ],
    )
