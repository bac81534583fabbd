"""Tests for stores with cells from other tools, other source releases, or a different municipality list."""

import csv
import datetime
import decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from recorte.datasets import EMPLOYMENT_LINKS
from recorte.errors import BatchMismatchWarning
from recorte.functions.exact import conform_to_schema, union_lossless
from recorte.jobs.extract import extract_dataset
from recorte.jobs.validate import validate_store
from recorte.operators.cohort import Cohort
from recorte.operators.placement import flag_misplaced
from recorte.settings import Settings
from recorte.sinks.store import Store
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows
from tests.tables import A, B, C, make_df, utc_timestamp

# This local time does not exist in São Paulo because of a daylight saving transition.
DST_GAP_TIMESTAMP = "2018-11-04T00:30:00.000001"


def write_batch_file(root, batch: int, year: int, **columns) -> None:
    path = (
        root / EMPLOYMENT_LINKS.folder / f"rais_vinculos_lote{batch:02d}_{year}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pd.DataFrame({"ano": year, **columns}).to_parquet(path, index=False)


def nanoseconds(*timestamps: str | None, zone: str | None = None) -> pd.Series:
    return pd.Series(
        [pd.Timestamp(timestamp, tz=zone) for timestamp in timestamps]
    ).dt.as_unit("ns")


def test_cells_written_by_pandas_are_read_losslessly(spark, tmp_path):
    sub_microsecond = nanoseconds("1969-12-31T23:59:59.000000123", None)
    timestamp_columns = {
        "zoned": nanoseconds(DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP, zone="UTC"),
        "naive": nanoseconds(DST_GAP_TIMESTAMP, None),
        "fine": sub_microsecond,
    }
    write_batch_file(
        tmp_path,
        1,
        2020,
        id_municipio=[int(A), None],
        code=[7, 2**53 + 1],
        pay=[1, 2],
        **timestamp_columns,
    )
    write_batch_file(
        tmp_path, 1, 2021, id_municipio=[A], code=["007"], pay=[2.5], zoned=[None]
    )
    store = Store(spark, str(tmp_path))
    cohort = Cohort.from_codes(spark, [A])
    with pytest.warns(BatchMismatchWarning):
        store.adopt(EMPLOYMENT_LINKS, cohort)

    naive_datetime = datetime.datetime.fromisoformat(DST_GAP_TIMESTAMP)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS).select(
            "id_municipio", "code", "pay", *timestamp_columns
        ),
        [
            (
                A,
                "7",
                1.0,
                utc_timestamp(DST_GAP_TIMESTAMP),
                naive_datetime,
                "1969-12-31T23:59:59.000000123",
            ),
            (None, str(2**53 + 1), 2.0, utc_timestamp(DST_GAP_TIMESTAMP), None, None),
            (A, "007", 2.5, None, None, None),
        ],
    )
    conformed_df = store.read(
        EMPLOYMENT_LINKS,
        schema="ano int, id_municipio string, naive timestamp, absent date",
    )
    assert_same_rows(
        flag_misplaced(conformed_df, cohort),
        [
            (2020, A, utc_timestamp(DST_GAP_TIMESTAMP), None, 1, "2020", False),
            (2020, None, None, None, 1, "2020", True),
            (2021, A, None, None, 1, "2021", False),
        ],
    )
    assert (
        store.read(EMPLOYMENT_LINKS, (2021, 2021)).dtypes
        == store.read(EMPLOYMENT_LINKS).dtypes
    )


@pytest.mark.parametrize(
    ("variants", "kind", "expected"),
    [
        ({"int": 1, "long": 2**60}, "bigint", [1, 2**60]),
        ({"long": 2**53 + 1, "double": 0.5}, "string", [str(2**53 + 1), "0.5"]),
        (
            {"int": 3, "decimal(3, 2)": decimal.Decimal("0.25")},
            "decimal(12,2)",
            [3, decimal.Decimal("0.25")],
        ),
        (
            {"timestamp": utc_timestamp(DST_GAP_TIMESTAMP), "array<int>": [1]},
            "string",
            [f"{DST_GAP_TIMESTAMP}+00:00", "[1]"],
        ),
    ],
)
def test_union_lossless_widens_types_and_preserves_values(
    spark, variants, kind, expected
):
    union_df = union_lossless(
        [
            make_df(spark, f"x {data_type}", [(value,)])
            for data_type, value in variants.items()
        ]
    )
    assert union_df.dtypes == [("x", kind)]
    assert_same_rows(union_df, zip(expected))


@pytest.mark.parametrize("value", [2.5, 2**40, "007"])
def test_conform_to_schema_rejects_lossy_casts(spark, value):
    with pytest.raises(Exception, match=f"x cannot be int, as it holds {value}"):
        conform_to_schema(
            spark.createDataFrame(pa.table({"x": [value]})), StructType.fromDDL("x int")
        ).collect()


def test_source_column_types_can_change_between_runs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    cohort = Cohort.from_codes(spark, [A])
    for data_type, row in {"int": (2020, int(A), 7), "string": (2021, A, "x")}.items():
        links_df = make_df(
            spark, f"ano int, id_municipio {data_type}, code {data_type}", [row]
        )
        extract_dataset(
            Sources(spark, locations={EMPLOYMENT_LINKS.table: links_df}),
            cohort,
            store,
            Settings(),
            EMPLOYMENT_LINKS,
        )
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS),
        [(2020, A, "7", 1, "2020"), (2021, A, "x", 1, "2021")],
    )


def test_cells_with_batch_mismatch_are_kept_and_reported_until_refresh(spark, tmp_path):
    write_batch_file(tmp_path, 1, 2020, id_municipio=[B, C])
    links_df = make_df(
        spark, "ano long, id_municipio string", [(2020, code) for code in (A, B, C)]
    )
    store = Store(spark, str(tmp_path))
    cohort = Cohort.from_codes(spark, [A, B, C], 2)
    extract_args = (
        Sources(spark, locations={EMPLOYMENT_LINKS.table: links_df}),
        cohort,
        store,
    )
    with pytest.warns(BatchMismatchWarning, match="1 adopted cell"):
        extract_dataset(*extract_args, Settings(), EMPLOYMENT_LINKS)
    (report_row,) = csv.DictReader(
        (tmp_path / "dados/controle/fora_do_lote_vinculos.csv").read_text().splitlines()
    )
    assert (
        report_row["lote"],
        report_row["periodo"],
        report_row["municipios_fora_do_lote"],
    ) == ("1", "2020", C)
    assert_same_rows(
        store.read(
            EMPLOYMENT_LINKS, municipalities=Cohort.from_codes(spark, [C])
        ).select("lote"),
        [(1,), (2,)],
    )

    index_path = tmp_path / "dados/controle/indice_particoes.csv"
    index_path.write_text("an older index")
    with pytest.warns(BatchMismatchWarning):
        validate_store(store, cohort)
    assert pd.read_csv(index_path)[["lote", "linhas"]].values.tolist() == [
        [1, 2],
        [2, 1],
    ]
    assert (
        index_path.with_stem("indice_particoes_fora_padrao").read_text()
        == "arquivo_fora_padrao\n"
    )

    extract_dataset(*extract_args, Settings(refresh=True), EMPLOYMENT_LINKS)
    assert_same_rows(
        store.read(EMPLOYMENT_LINKS).select("id_municipio", "lote"),
        [(A, 1), (B, 1), (C, 2)],
    )
    assert store.report_misplaced(EMPLOYMENT_LINKS, cohort) == 0
    assert pd.read_csv(tmp_path / "dados/controle/fora_do_lote_vinculos.csv").empty
