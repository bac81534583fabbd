"""Tests for the Project entry point and the CLI against a project directory."""

import json
import logging

import pandas as pd
import pytest

from recorte.cli import main
from recorte.datasets import EMPLOYMENT_LINKS
from recorte.errors import EmptySelectionError, SettingsError, SourceError
from recorte.functions.periods import Bounds
from recorte.jobs.project import Project
from recorte.plans.sizing import estimate_bytes
from recorte.settings import Settings
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows
from tests.tables import JAN, RECORD_TABLES, A, B, C, make_df, make_sources


@pytest.fixture(scope="module")
def source_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    sources = make_sources(
        spark,
        rais_vinculos=[
            {"ano": 2020, "id_municipio": A},
            {"ano": 2021, "id_municipio": B},
        ],
        rais_estabelecimentos=[{"ano": 2021, "id_municipio": A}],
        caged_movimentacao=[{"ano": 2023, "mes": 1, "id_municipio": A}],
        cnpj_estabelecimentos=[{"data": JAN, "id_municipio": B}],
    )
    for table_name in RECORD_TABLES:
        partition_cols = ["ano"] if table_name == EMPLOYMENT_LINKS.table else []
        sources.table(table_name).coalesce(1).write.partitionBy(
            *partition_cols
        ).parquet(str(folder / f"{table_name}.parquet"))
    return folder


def write_config(root, **config):
    (root / "config.json").write_text(json.dumps(config))


def test_missing_settings_use_defaults(spark, tmp_path):
    project = Project.load(spark, str(tmp_path), inline=[A, B])
    assert (project.settings, project.cohort.size, project.cohort.batch_size) == (
        Settings(),
        2,
        5,
    )


def test_municipality_file_takes_precedence_over_inline_list(spark, tmp_path):
    write_config(
        tmp_path,
        arquivo_municipios="lista.csv",
        lote_tamanho=1,
        ano_final="2020",
        snapshot_inicial=None,
    )
    (tmp_path / "lista.csv").write_text(f"id_municipio\n{B}\n{A}\n")
    project = Project.load(spark, str(tmp_path), inline=[C])
    assert project.settings == Settings(years=Bounds(None, 2020))
    assert_same_rows(project.cohort.members, [(B, 1, 1), (A, 2, 2)])


@pytest.mark.parametrize(
    "text",
    [
        '{"lote_tamanho": 0}',
        '{"lote_tamanho": "few"}',
        '{"validacao_municipios": "sometimes"}',
        '{"ano_final": "last"}',
        '{"sobrescrever": "false"}',
        "[]",
        "{",
    ],
)
def test_invalid_config_raises_settings_error(spark, tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SettingsError):
        Project.load(spark, str(tmp_path), inline=[A])


def test_source_location_accepts_table_path_or_explicit_format(spark, tmp_path):
    links_df = make_df(spark, "ano int, id_municipio string", [(2020, A)])
    links_df.createOrReplaceTempView("links_view")
    links_df.write.orc(str(tmp_path / "orc"))
    links_df.write.parquet(str(tmp_path / "parquet"))
    for location in (
        "links_view",
        str(tmp_path / "parquet"),
        {"format": "orc", "path": str(tmp_path / "orc")},
    ):
        assert_same_rows(
            Sources(spark, locations={EMPLOYMENT_LINKS.table: location}).records(
                EMPLOYMENT_LINKS
            ),
            [(2020, A)],
        )
    with pytest.raises(SourceError, match=EMPLOYMENT_LINKS.table):
        Sources(spark).records(EMPLOYMENT_LINKS)


def test_estimate_bytes_falls_back_from_catalog_to_file_sizes_to_none(
    spark, source_folder
):
    blocks = [
        (EMPLOYMENT_LINKS.table, "2020", 5),
        (EMPLOYMENT_LINKS.table, "2020", 6),
        (EMPLOYMENT_LINKS.table, "2021", None),
    ]
    sources_with_catalog = make_sources(spark, fonte_blocos=blocks)
    assert [
        estimate_bytes(sources_with_catalog, EMPLOYMENT_LINKS, years)
        for years in (["2019", "2020"], ["2020", "2021"])
    ] == [11, None]
    (parquet_file,) = source_folder.glob("rais_vinculos.parquet/ano=2020/*.parquet")
    assert (
        estimate_bytes(Sources(spark, str(source_folder)), EMPLOYMENT_LINKS, ["2020"])
        == parquet_file.stat().st_size
    )
    assert estimate_bytes(make_sources(spark), EMPLOYMENT_LINKS, ["2020"]) is None


def test_dry_run_overwrites_plan_and_writes_nothing_else(
    spark, tmp_path, source_folder
):
    for batch_size in (5, 1):
        write_config(tmp_path, lote_tamanho=batch_size)
        project = Project.load(spark, str(tmp_path), str(source_folder), [A, B, C])
        project.run("rais", dry_run=True)
    assert [path.name for path in tmp_path.glob("dados/*/*")] == ["plano_rais.csv"]
    plan = pd.read_csv(tmp_path / "dados/controle/plano_rais.csv")[
        ["base", "particoes_previstas"]
    ]
    assert plan.values.tolist() == [["RAIS vinculos", 6], ["RAIS estabelecimentos", 3]]


def test_run_all_stops_at_first_failure(spark, tmp_path, source_folder, caplog):
    write_config(tmp_path, competencia_final="2023", estimar_custo=False)
    project = Project.load(spark, str(tmp_path), str(source_folder), [A, B])
    for dry_run in (True, False):
        with caplog.at_level(logging.INFO, "recorte"), pytest.raises(
            EmptySelectionError, match="Novo CAGED"
        ):
            project.run("all", dry_run)
    assert_same_rows(
        project.store.cells().select("tipo").distinct(),
        [("vinculos",), ("estabelecimentos",)],
    )
    assert "to read" not in caplog.text


def test_cli_extracts_validates_exports_and_verifies(
    spark, tmp_path, source_folder, capsys, caplog
):
    options = [
        "--root",
        str(tmp_path),
        "--sources",
        str(source_folder),
        "--municipalities",
        A,
        B,
    ]
    assert main(["extract", "caged", *options]) == 0
    assert "Novo CAGED: 1 period(s) to read" in caplog.text
    assert "Novo CAGED 2023-01: 0.000 GB" in caplog.text
    assert main(["validate", *options]) == 0
    assert main(["settings", *options]) == 0
    assert "2 municipalities in 1 batches" in capsys.readouterr().out
    export_dir = tmp_path / "export"
    assert (
        main(["export", str(export_dir), *options])
        == main(["verify", "--root", str(export_dir)])
        == 0
    )
    next(export_dir.glob("dados/processado/caged/*")).unlink()
    assert main(["verify", "--root", str(export_dir)]) == 1
    assert (
        "lost: dados/processado/caged/novo_caged_lote01_2023_01.parquet"
        in capsys.readouterr().err
    )
    assert main(["extract", "--root", str(tmp_path)]) == 1
    assert "list is empty" in capsys.readouterr().err
