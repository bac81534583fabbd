import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recorte import workspace
from recorte.errors import CoverageError, CoverageWarning, SettingsError, SourceError
from recorte.operators import cohort as cohort_module
from recorte.operators.cohort import Cohort
from recorte.operators.coverage import check_coverage
from recorte.sources.municipality_list import read_municipality_list
from recorte.stores.fleet import (
    resolve_settings,
    find_settings_errors,
    explode_store_members,
)
from tests.comparison import assert_same_rows
from tests.tables import A, B, C, make_df

CODE_ENTRIES = st.sampled_from(
    [None, "", "\xa0", A, f" {A}", B, f"{B}\t", C, "123", "it's"]
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(entries=st.lists(CODE_ENTRIES, max_size=9), size=st.integers(1, 3))
def test_codes_are_deduplicated_and_batched_in_input_order(spark, entries, size):
    stripped = [(entry or "").strip() for entry in entries]
    codes = sorted(set(stripped) - {""}, key=stripped.index)
    expected = [
        (code, index + 1, index // size + 1) for index, code in enumerate(codes)
    ]
    assert_same_rows(Cohort.from_codes(spark, entries, size).members, expected)
    store_df = make_df(
        spark,
        "acervos",
        [{"id_acervo": 1, "lista_municipios": entries, "lote_tamanho": size}],
    )
    assert_same_rows(
        explode_store_members(resolve_settings(store_df)).drop("id_acervo"), expected
    )


@pytest.mark.parametrize(
    ("codes", "message"),
    [([" ", None], "empty"), ([A, "123", "abcdefg"], "'123', 'abcdefg'")],
)
def test_rejects_empty_or_malformed_code_list(spark, codes, message):
    with pytest.raises(SettingsError, match=message):
        Cohort.from_codes(spark, codes).require_valid()


def test_rejects_batch_size_below_one(spark):
    with pytest.raises(SettingsError, match="at least 1"):
        Cohort.from_codes(spark, [A], 0)


def test_municipality_list_is_read_as_strings_in_file_order(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text(
        f'nome,id_municipio\n"two\nlines, ""quoted""",{B}\nnone,\n\nzero,{A}\n',
        encoding="utf-8-sig",
    )
    assert_same_rows(
        Cohort.from_list(read_municipality_list(spark, str(path)), 1).members,
        [(B, 1, 1), (A, 2, 2)],
    )


def test_municipality_list_requires_code_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text(f"codigo\n{A}\n")
    with pytest.raises(SourceError, match="id_municipio"):
        read_municipality_list(spark, str(tmp_path / "list.csv"))


@pytest.mark.parametrize("huge", [False, True])
def test_records_are_routed_by_exact_code_match(spark, monkeypatch, huge):
    if huge:
        monkeypatch.setattr(cohort_module, "MAX_CONSTANT_CODES", 1)
        monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 1)
    cohort = Cohort.from_codes(spark, [B, A, B], 1)
    string_codes_df = make_df(
        spark,
        "id_municipio string",
        [(A,), (A,), (B,), (C,), (f"{B} ",), (A[1:],), (None,)],
    )
    assert_same_rows(cohort.restrict(string_codes_df), [(A,), (A,), (B,)])
    assert_same_rows(cohort.route(string_codes_df), [(A, 2), (A, 2), (B, 1)])
    numeric_codes_df = make_df(spark, "id_municipio long", [(int(A),), (int(C),)])
    assert_same_rows(cohort.route(numeric_codes_df), [(int(A), 2)])


def test_single_table_coverage_check_in_each_mode(spark):
    cohort = Cohort.from_codes(spark, [C, B, A])
    records_df = make_df(spark, "id_municipio string", [(B,), (None,), ("9999999",)])
    with pytest.raises(CoverageError, match=f"{A}, {C}"):
        check_coverage(records_df, cohort, "STRICT")
    with pytest.warns(CoverageWarning, match=f"{A}, {C}"):
        assert check_coverage(records_df, cohort) == [A, C]
    assert check_coverage(records_df, Cohort.from_codes(spark, [B]), "strict") == []
    assert check_coverage(records_df.toDF("other"), cohort, "off") == []
    with pytest.raises(SourceError, match="id_municipio"):
        check_coverage(records_df.toDF("other"), cohort)


def test_reports_all_settings_errors_per_store(spark):
    stores = [
        {
            "id_acervo": 1,
            "lista_municipios": [f"\t{A}", None],
            "validacao_municipios": " Strict\xa0",
        },
        {"id_acervo": 2, "lote_tamanho": 0, "validacao_municipios": ""},
        {"id_acervo": 3, "lista_municipios": [" 12", "12 ", A, "x"]},
    ]
    expected = [
        (2, "empty_cohort", ""),
        (2, "bad_batch_size", "0"),
        (2, "bad_mode", ""),
    ]
    expected += [(3, "bad_code", "12"), (3, "bad_code", "x")]
    assert_same_rows(find_settings_errors(make_df(spark, "acervos", stores)), expected)
