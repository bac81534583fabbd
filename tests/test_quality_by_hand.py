"""Tests for the source data quality checks on small inputs with hand-computed expected results."""

from recorte.quality import queries
from recorte.quality.profile import quarantine_unroutable
from recorte.sinks.versioned import VersionedTable
from recorte.sources.tables import Sources
from tests.comparison import assert_same_rows
from tests.plans import count_shuffled_rows
from tests.tables import JAN, JUN, A, B, C, utc_timestamp, make_partial_rows

NAN = float("nan")


def test_coverage_gap_spans_year_missing_from_entire_source(lake):
    links = make_partial_rows(
        "ano id_municipio",
        (2017, A),
        (2018, B),
        (2020, f"{A} "),
        (2021, A),
        (2022, None),
        (None, A),
    )
    result_df = queries.missing_municipalities(
        *lake(rais_vinculos=links, municipios=[(2, A), (1, f" {A}"), (3, "")])
    )
    assert_same_rows(
        result_df,
        [
            ("vinculos", "2018", A, 1, "2018", "2020", 2),
            ("vinculos", "2020", A, 1, "2018", "2020", 2),
            ("vinculos", "2022", A, 1, "2022", "2022", 1),
        ],
    )


def test_volume_anomalies_use_median_of_previous_six_source_months(lake):
    months = [1, 2, 3, 4, 5, 7, 8, 9, 10]
    counts = {A: [18, 18, 18, 22, 22, 99, 10, 30, 22], B: [0, 0, 0, 0, 0, 0, 9, 10, 0]}
    rows = [
        (2023, month, code)
        for code in counts
        for i, month in enumerate(months)
        for _ in range(counts[code][i])
    ]
    tables = lake(
        caged_movimentacao=make_partial_rows("ano mes id_municipio", *rows),
        municipios=[(1, A), (2, B)],
    )
    assert_same_rows(
        queries.volume_anomalies(*tables).drop("ano"),
        [
            (A, 8, 10, 20.0, "low"),
            (A, 9, 30, 20.0, "high"),
            (A, 10, 22, 22.0, "normal"),
            (B, 8, 9, 0.0, "normal"),
            (B, 9, 10, 0.0, "high"),
            (B, 10, 0, 0.0, "normal"),
        ],
    )


def test_unroutable_rows_are_quarantined_with_first_failure_reason(
    spark, lake, tmp_path
):
    invalid_rows = [
        (2023, None, None, "no_period"),
        (2023, 1, None, "no_code"),
        *[(2023, 1, f"{A}\n", "bad_code")] * 2,
    ]
    rows = make_partial_rows(
        "ano mes id_municipio", (2023, 1, "9999999"), *(row[:3] for row in invalid_rows)
    )
    sources = Sources(*lake(caged_movimentacao=rows))
    counts_df = quarantine_unroutable(sources, str(tmp_path)).drop("tipo")
    assert_same_rows(
        counts_df,
        [
            ("routable", 1, 0.2),
            ("no_period", 1, 0.2),
            ("no_code", 1, 0.2),
            ("bad_code", 2, 0.4),
        ],
    )
    quarantine_df = VersionedTable(spark, f"{tmp_path}/movimentacao").read()
    assert quarantine_df.columns == [*sources.movements.columns, "reason"]
    assert_same_rows(
        quarantine_df.select("ano", "mes", "id_municipio", "reason"), invalid_rows
    )


def test_malformed_code_is_recovered_only_when_exactly_one_valid_code_matches(lake):
    codes = [A, B, C, f" {B}", A[:6], A[1:], A[1:], B[:6], "x", None]
    result_df = queries.recoverable_codes(
        *lake(rais_vinculos=[{"id_municipio": code} for code in codes])
    )
    expected = [
        (f" {B}", 1, "padded", B),
        (A[:6], 1, "cut_short", A),
        (A[1:], 2, "lost_zeros", A),
    ]
    assert_same_rows(
        result_df.drop("tipo"),
        [*expected, (B[:6], 1, None, None), ("x", 1, None, None)],
    )


def test_state_conflicts_use_most_frequent_state_across_sources_with_alphabetical_tiebreak(
    lake,
):
    tables = lake(
        rais_vinculos=make_partial_rows(
            "id_municipio sigla_uf",
            (A, "XA"),
            (A, "XB"),
            (B, "XB"),
            (B, "XA"),
            (B, None),
        ),
        caged_movimentacao=make_partial_rows("id_municipio sigla_uf", (A, "XB")),
    )
    assert_same_rows(
        queries.state_conflicts(*tables),
        [("vinculos", A, "XA", "XB", 1), ("vinculos", B, "XB", "XA", 1)],
    )


def test_column_profile_separates_nulls_from_blanks_and_counts_nan_once(lake):
    rows = [
        (2020, "1", NAN),
        (2020, "1 ", NAN),
        (2020, "\xa0\t", 0.0),
        (2020, "", -0.0),
        (2020, None, None),
    ]
    links = make_partial_rows("ano sexo tempo_emprego", *rows, (None, "2", 1))
    result_df = queries.source_column_profile(*lake(rais_vinculos=links))
    assert_same_rows(
        result_df.filter(
            "column_name IN ('ano', 'sexo', 'tempo_emprego', 'idade')"
        ).drop("tipo", "periodo"),
        [("sexo", 5, 1, 2, 4), ("tempo_emprego", 5, 1, 0, 2), ("idade", 5, 5, 0, 0)],
    )


def test_duplicate_detection_is_null_safe_and_nan_safe(lake):
    rows = (
        [(2020, None, NAN)] * 3
        + [(2020, "a", 1.0)] * 2
        + [(2020, "A", 1.0), (2021, "a", 1.0), (None, "a", 1.0)]
    )
    result_df = queries.repeated_records(
        *lake(rais_vinculos=make_partial_rows("ano sexo tempo_emprego", *rows))
    )
    assert_same_rows(
        result_df, [("vinculos", "2020", 6, 3, 2, 3), ("vinculos", "2021", 1, 1, 0, 1)]
    )


def test_rows_with_same_hash_are_duplicates_only_if_equal(lake):
    # Spark's hash skips nulls, so rows collide when a value and a null swap columns.
    rows = [
        (2020, "1", None, 1.0),
        (2020, None, "1", 1.0),
        (2021, "", "", 0.0),
        (2021, "", "", -0.0),
    ]
    links = make_partial_rows(
        "ano sexo cbo_2002 tempo_emprego", *rows, *[(2022, None, None, None)] * 4
    )
    assert_same_rows(
        queries.repeated_records(*lake(rais_vinculos=links)).drop("tipo"),
        [("2020", 2, 2, 0, 1), ("2021", 2, 1, 1, 2), ("2022", 4, 1, 1, 4)],
    )


def test_duplicate_detection_avoids_shuffling_all_columns_of_unique_rows(lake):
    links = make_partial_rows(
        "ano idade", *((2020, number) for number in [*range(2_000), *range(10)])
    )
    result_df = queries.repeated_records(*lake(rais_vinculos=links))
    assert 10 <= sum(count_shuffled_rows(result_df, "idade")) < 100
    assert_same_rows(result_df, [("vinculos", "2020", 2_010, 2_000, 10, 2)])


def test_registry_audits_report_join_fan_out_and_conflicting_duplicate_keys(lake):
    tables = lake(
        cnpj_estabelecimentos=make_partial_rows(
            "data cnpj cnpj_basico",
            *[(JAN, "11", "1")] * 2,
            (JAN, "x", None),
            (JUN, "11", "1"),
            (None, "", "1"),
        ),
        cnpj_empresas=make_partial_rows(
            "data cnpj_basico porte",
            (JAN, "1", "1"),
            (JAN, "1", None),
            (JAN, None, "1"),
        ),
        cnpj_simples=[{"cnpj_basico": "1"}] * 3 + [{}],
    )
    assert_same_rows(
        queries.registry_join_audit(*tables),
        [(JAN, 3, 1, 2, 1, 2, 13), (JUN, 1, 1, 0, 0, 1, 3)],
    )
    assert_same_rows(
        queries.registry_key_conflicts(*tables),
        [
            ("cnpj", JAN, 2, 1, 0, 1),
            ("cnpj", JUN, 1, 0, 0, 0),
            ("cnpj_basico", JAN, 1, 1, 1, 1),
        ],
    )


def test_load_delay_is_measured_in_utc_calendar_months(lake):
    loads = [
        (1, "2023-11-30T23:59"),
        (1, "2024-01-01T00:30"),
        (0, "2024-01-31T23:00"),
        (-1, "2025-02-01T01:00"),
    ]
    rows = [(2023, 12, sign, utc_timestamp(loaded_at)) for sign, loaded_at in loads]
    rows += [(2023, 13, 1, utc_timestamp("2024-01-01")), (2023, 12, 1, None)]
    tables = lake(
        caged_movimentacao=make_partial_rows(
            "ano mes saldo_movimentacao carregado_em", *rows
        )
    )
    result_df = queries.late_movement_revisions(*tables).drop("ano", "mes")
    assert_same_rows(
        result_df, [(-1, 1, 1, 1, 0.25), (1, 2, 1, 2, 0.75), (14, 1, -1, 1, 1.0)]
    )


def test_annual_reconciliation_reports_null_for_missing_source_and_zero_for_no_active_links(
    lake,
):
    links = [(2020, A, 1), (2020, A, 1), (2020, B, 0), (2021, A, None), (2020, None, 1)]
    employers = [(2020, A, 5), (2020, A, None), (2020, B, None), (2020, C, 4)]
    tables = lake(
        rais_vinculos=make_partial_rows("ano id_municipio vinculo_ativo_3112", *links),
        rais_estabelecimentos=make_partial_rows(
            "ano id_municipio quantidade_vinculos_ativos", *employers
        ),
    )
    assert_same_rows(
        queries.annual_sources_reconciliation(*tables),
        [
            (2020, A, 2, 5, -3, "different"),
            (2020, B, 0, 0, 0, "equal"),
            (2020, C, None, 4, None, "establishments_only"),
            (2021, A, 0, None, None, "links_only"),
        ],
    )


def test_stock_flow_reconciliation_requires_current_and_previous_year(lake):
    links = [(2020, A, 1), *[(2021, A, 1)] * 3, (2021, C, 0), (2023, A, 1)]
    movements = [
        (2021, A, 1),
        (2021, A, 1),
        (2021, A, -1),
        (2021, B, -1),
        (2021, C, 0),
        (2020, A, 1),
        (2023, A, 1),
    ]
    tables = lake(
        rais_vinculos=make_partial_rows("ano id_municipio vinculo_ativo_3112", *links),
        caged_movimentacao=make_partial_rows(
            "ano id_municipio saldo_movimentacao", *movements
        ),
    )
    expected = [(2021, A, 1, 3, 2, 1, 1, 0.5), (2021, B, 0, 0, 0, 1, 1, None)]
    assert_same_rows(queries.stock_flow_reconciliation(*tables), expected)
