"""Test data builders. All data is synthetic, including the dirty values."""

import datetime
import io
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recorte.sources.tables import Sources

A = "0100001"
B = "3500002"
C = "3500003"
D = "3500004"
JAN = datetime.date(2023, 1, 14)
JUN = datetime.date(2023, 6, 10)
DEC = datetime.date(2024, 12, 14)

SCHEMAS = {
    "rais_vinculos": """ano int, sigla_uf string, id_municipio string, id_municipio_trabalho string,
        vinculo_ativo_3112 int, tempo_emprego double, quantidade_horas_contratadas int, valor_remuneracao_media double,
        cnae_2_subclasse string, cbo_2002 string, idade int, grau_instrucao int, sexo string, mes_admissao int,
        mes_desligamento int""",
    "rais_estabelecimentos": """ano int, id_municipio string, cnae_2_subclasse string, quantidade_vinculos_ativos int,
        sigla_uf string""",
    "caged_movimentacao": """ano int, mes int, sigla_uf string, id_municipio string, saldo_movimentacao int,
        salario_mensal double, cnae_2_subclasse string, cbo_2002 string, indicador_fora_prazo int,
        carregado_em timestamp""",
    "cnpj_estabelecimentos": """data date, cnpj string, cnpj_basico string, identificador_matriz_filial string,
        nome_fantasia string, situacao_cadastral string, data_situacao_cadastral date, data_inicio_atividade date,
        cnae_fiscal_principal string, cnae_fiscal_secundaria string, sigla_uf string, id_municipio string,
        telefone string, email string, cep string""",
    "cnpj_empresas": """data date, cnpj_basico string, razao_social string, natureza_juridica string,
        qualificacao_responsavel string, capital_social double, porte string, ente_federativo string""",
    "cnpj_simples": """cnpj_basico string, opcao_simples int, data_opcao_simples date, data_exclusao_simples date,
        opcao_mei int, data_opcao_mei date, data_exclusao_mei date""",
    "fonte_blocos": "tabela string, periodo string, tamanho_bytes long",
    "acervos": """id_acervo long, lista_municipios array<string>, lote_tamanho int, ano_inicial int, ano_final int,
        competencia_inicial string, competencia_final string, snapshot_inicial string, snapshot_final string,
        sobrescrever boolean, validacao_municipios string""",
    "arquivos": "id_acervo long, arquivo string, modificado_em timestamp, conteudo binary",
    "manifesto": "id_acervo long, linha long, texto string",
    "municipios": "linha long, id_municipio string",
}
RECORD_TABLES = list(SCHEMAS)[:6]


def _table(struct: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(struct.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema or table name. Columns omitted from a mapping row are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_table(struct, rows), struct)


def write_tables(folder: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write every table to `folder` as Parquet, empty unless rows are given. Requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _table(StructType.fromDDL(schema), rows.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_partial_rows(column_names: str, *rows: tuple) -> list[dict]:
    """Build dict rows for a subset of columns, given as space-separated `column_names`."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_sources(spark: SparkSession, **rows: Iterable[Mapping]) -> Sources:
    """Build Sources with the given rows in each named table; the other record tables are empty."""
    rows_by_table = dict.fromkeys(RECORD_TABLES, ()) | rows
    return Sources(
        spark,
        locations={
            name: make_df(spark, name, table_rows)
            for name, table_rows in rows_by_table.items()
        },
    )


def utc_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def parquet_bytes(row_group_size: int | None = None, **columns) -> bytes:
    """Serialize the given columns to an in-memory Parquet file."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=row_group_size)
    return buffer.getvalue()


def _edge_case_values(field: pa.Field) -> list:
    if field.name == "mes":
        return [None, 0, 13]
    if field.name == "ano" or pa.types.is_temporal(field.type):
        return [None]
    if pa.types.is_floating(field.type):
        return [None, float("nan"), float("inf"), -1.5, 0.0]
    if pa.types.is_integer(field.type):
        return [None, -1, 0, 2**31 - 1]
    return [None, "", " \t\xa0", "1234567\n", "١٢٣٤٥٦٧", 'ç,"x"']


def inject_dirty_data(source: Path, target: Path, fraction: float = 0.02) -> str:
    """Copy the tables, adding duplicate rows and keys to record tables, and nulls and edge cases to their columns."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        if name in RECORD_TABLES:
            rows = table.to_pylist()
            sample_size = int(len(rows) * fraction)
            rows += [dict(row) for row in rng.sample(rows, sample_size)]
            for field in table.schema:
                for row in rng.sample(rows, sample_size):
                    row[field.name] = rng.choice(_edge_case_values(field))
            table = pa.Table.from_pylist(
                rows + rng.sample(rows, sample_size), table.schema
            )
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)
