import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from recorte.functions.codes import (
    positive_amount_or_null,
    division,
    is_municipality_code,
    municipality_code,
)
from recorte.functions.names import (
    parse_batch_number,
    cell_name,
    is_valid_cell_name,
    parse_period_label,
)
from recorte.functions.parquet import footer_counts, footer_leaves
from recorte.functions.periods import MONTHS, YEARS, Bounds, utc_month_number
from recorte.functions.sizes import format_size, sum_if_all_known
from recorte.functions.text import WHITE_SPACE, is_one_of, strip, zero_pad
from tests.tables import make_df, utc_timestamp, parquet_bytes


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {
            chr(code_point)
            for code_point in range(sys.maxunicode)
            if chr(code_point).isspace()
        }
        - separators
    )
    texts = [f"{WHITE_SPACE}a b{WHITE_SPACE}", WHITE_SPACE, None]
    assert evaluate(spark, "string", texts, strip("x")) == ["a b", "", None]


def test_codes_require_exactly_seven_ascii_digits(spark):
    codes = ["0012345", "123", "abcdefg", "1234567\n", " 1234567", "١٢٣٤٥٦٧", None]
    assert evaluate(spark, "string", codes, is_municipality_code("x")) == [
        True,
        *[False] * 5,
        None,
    ]
    assert evaluate(spark, "string", codes, division("x")) == ["00", *[None] * 6]


def test_integer_municipality_codes_are_zero_padded(spark):
    df = make_df(spark, "id_municipio long", [(12345,), (123456789,), (None,)])
    assert [row[0] for row in df.select(municipality_code(df)).collect()] == [
        "0012345",
        "123456789",
        None,
    ]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, "int", [0, 7, 100, -5, None], zero_pad(col("x"), 2)) == [
        "00",
        "07",
        "100",
        "-5",
        None,
    ]


def test_non_positive_and_non_finite_amounts_become_null(spark):
    amounts = [1.5, 0.0, -1.0, float("nan"), float("inf"), None]
    assert evaluate(spark, "double", amounts, positive_amount_or_null("x")) == [
        1.5,
        *[None] * 5,
    ]


def test_is_one_of_rejects_values_that_need_escaping(spark):
    with pytest.raises(ValueError, match="not a plain code"):
        is_one_of("x", ["1') OR ('1"])


@pytest.mark.parametrize(
    ("grain", "labels", "bounds", "selected"),
    [
        (YEARS, ["999", "2020", "2021"], Bounds(1000, 2020), [False, True, False]),
        (YEARS, ["999", "2020"], Bounds(None, 0), [False, False]),
        (MONTHS, ["2022-12", "2023-01"], Bounds(None, "2023"), [True, False]),
        (MONTHS, ["2022-12", "2023-01"], Bounds("2023", ""), [False, True]),
        (MONTHS, ["2022-12", "2023-01"], Bounds("2023-01", "2022-12"), [False, False]),
    ],
)
def test_bounds_compare_years_numerically_and_other_labels_lexicographically(
    spark, grain, labels, bounds, selected
):
    assert (
        evaluate(spark, "string", labels, grain.selects(col("x"), bounds)) == selected
    )


def test_month_label_is_null_when_year_or_month_is_null(spark):
    months_df = make_df(spark, "ano int, mes int", [(2020, 1), (2020, None), (None, 1)])
    assert [row[0] for row in months_df.select(MONTHS.label()).collect()] == [
        "2020-01",
        None,
        None,
    ]


def test_month_number_uses_utc_month_boundaries(spark):
    timestamps = [
        utc_timestamp("2024-02-01T00:00:00"),
        utc_timestamp("2024-01-31T23:59:59.999999"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, "timestamp", timestamps, utc_month_number("x")) == [
        2024 * 12 + 1,
        2024 * 12,
        1969 * 12 + 11,
    ]


def test_format_size_rounds_half_to_even(spark):
    labels = evaluate(
        spark, "long", [0, 2**26, 3 * 2**26, 5000 * 2**30, None], format_size(col("x"))
    )
    assert labels == ["0.000 GB", "0.062 GB", "0.188 GB", "5000.000 GB", "indisponível"]


@pytest.mark.parametrize(("sizes", "total"), [([1, 2], 3), ([1, None], None), ([], 0)])
def test_total_is_null_when_any_size_is_null(spark, sizes, total):
    assert evaluate(spark, "long", sizes, sum_if_all_known("x")) == [total]


def test_cell_names_round_trip(spark):
    cells = [
        ("vinculos", 1, "2020"),
        ("movimentacao", 12, "2023-01"),
        ("snapshot", 100, "2023-03-11"),
    ]
    names_df = make_df(spark, "tipo string, lote int, periodo string", cells).select(
        "tipo", cell_name().alias("name")
    )
    assert [row.name for row in names_df.collect()] == [
        "rais_vinculos_lote01_2020.parquet",
        "novo_caged_lote12_2023_01.parquet",
        "cnpj_lote100_2023-03-11.parquet",
    ]
    assert (
        names_df.select(
            "tipo", parse_batch_number(col("name")), parse_period_label(col("name"))
        ).collect()
        == cells
    )


def test_cell_name_validation_checks_only_the_pattern(spark):
    cases = [
        ("vinculos", "rais_estabelecimentos_lote00_2020.parquet", True),
        ("movimentacao", "novo_caged_lote01_2023_13.parquet", True),
        ("vinculos", "rais_vinculos_lote100_2020.parquet", False),
        ("vinculos", "_rais_vinculos_lote01_2020.parquet", False),
        ("vinculos", "rais_vinculos_lote01_2020.parquet\n", False),
        ("snapshot", "novo_caged_lote01_2023_01.parquet", False),
    ]
    names_df = make_df(spark, "tipo string, name string, expected boolean", cases)
    assert (
        names_df.select("tipo", "name", is_valid_cell_name(col("name"))).collect()
        == cases
    )


def test_footer_parsing_returns_metadata_or_null_for_corrupt_files(spark):
    valid_file = parquet_bytes(
        row_group_size=2, plain=[1, 2, 3], nested=[{"a": 1.0, "b": "x"}] * 3
    )
    zero_row_file = parquet_bytes(plain=pa.array([], pa.int64()))
    # Deliberately corrupt inputs: truncated, too short, invalid footer length, and malformed footer.
    corrupt_files = [
        valid_file[:-9],
        b"",
        b"PAR1",
        b"PAR1\xff\xff\xff\xffPAR1",
        b"PAR1\xff\xff\xff\xff\x04\0\0\0PAR1",
        None,
    ]
    counts = evaluate(
        spark,
        "binary",
        [valid_file, zero_row_file, *corrupt_files],
        footer_counts(col("x")),
    )
    assert counts == [(3, 2, 3), (0, 1, 1), *[None] * len(corrupt_files)]
    leaf_columns = evaluate(spark, "binary", [valid_file], footer_leaves(col("x")))
    assert leaf_columns == [
        [("plain", "INT64"), ("nested.a", "DOUBLE"), ("nested.b", "BYTE_ARRAY")]
    ]
