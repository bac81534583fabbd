"""Tests for the registry analyses and store disk usage on small inputs with hand-computed expected results."""

import random
from datetime import date, timedelta

from recorte.registry import queries
from recorte.stores.queries import store_disk_use
from tests.comparison import assert_same_rows
from tests.tables import DEC, JAN, JUN, A, B, C, utc_timestamp, make_partial_rows

LIFECYCLE_COLUMNS = (
    "cnpj data_inicio_atividade situacao_cadastral data_situacao_cadastral"
)


def test_tax_regime_interval_is_start_inclusive_and_end_exclusive(lake):
    intervals = [
        ("1", JAN, DEC, None, None),
        ("1", date(2020, 1, 1), JUN, JUN, JUN + timedelta(1)),
    ]
    intervals += [("2", None, DEC, DEC, JAN)]
    establishments = [
        (day, company, "2") for day in (JAN, JUN, DEC) for company in ("1", "1", "2")
    ] + [(JAN, "3", "8")]
    tables = lake(
        cnpj_simples=make_partial_rows(
            "cnpj_basico data_opcao_simples data_exclusao_simples data_opcao_mei data_exclusao_mei",
            *intervals,
        ),
        cnpj_estabelecimentos=make_partial_rows(
            "id_municipio data cnpj_basico situacao_cadastral",
            *((A, *row) for row in establishments),
        ),
    )
    assert_same_rows(
        queries.tax_regime_at_snapshot(*tables).drop("id_municipio"),
        [
            (JAN, "simples", 1),
            (JAN, "general", 1),
            (JUN, "mei", 1),
            (JUN, "general", 1),
            (DEC, "general", 2),
        ],
    )


def test_entries_exits_and_relocations_reconcile_snapshot_counts(lake):
    before = [
        (JAN, "stays", A, "2"),
        (JAN, "moves", A, "2"),
        (JAN, "closes", A, "2"),
        (JAN, "vanishes", B, "2"),
    ]
    after = [
        (JUN, "stays", A, "2"),
        (JUN, "stays", A, "8"),
        (JUN, "moves", B, "2"),
        (JUN, "closes", A, "8"),
    ]
    after += [(JUN, "new", C, "2"), (JUN, "new", C, "2"), (JUN, None, C, "2")]
    tables = lake(
        cnpj_estabelecimentos=make_partial_rows(
            "data cnpj id_municipio situacao_cadastral", *before, *after
        )
    )
    assert_same_rows(
        queries.registry_snapshot_changes(*tables),
        [
            (JUN, JAN, A, 3, 0, 0, 1, 1, 1),
            (JUN, JAN, B, 1, 0, 1, 1, 0, 1),
            (JUN, JAN, C, 0, 1, 0, 0, 0, 1),
        ],
    )


def test_business_demography_counts_only_closed_status_as_exit_and_drops_invalid_dates(
    lake,
):
    lifecycles = [
        ("closed", date(2010, 5, 1), "8", date(2016, 1, 1)),
        ("closed", date(2011, 5, 1), "8", date(2015, 1, 1)),
        ("suspended", date(2010, 12, 31), "3", date(2012, 1, 1)),
        ("filler", date(1900, 1, 1), "2", None),
        ("backwards", date(2013, 1, 2), "8", date(2013, 1, 1)),
    ]
    rows = [
        row | {"data": DEC, "id_municipio": A}
        for row in make_partial_rows(LIFECYCLE_COLUMNS, *lifecycles)
    ]
    rows.append(
        {
            "data": JAN,
            "id_municipio": A,
            "cnpj": "earlier",
            "data_inicio_atividade": date(2001, 1, 1),
        }
    )
    result_df = queries.business_demography(*lake(cnpj_estabelecimentos=rows))
    assert_same_rows(result_df, [(A, 2010, 2, 0, 2), (A, 2015, 0, 1, 1)])


def test_headquarters_may_be_closed_but_must_be_in_same_snapshot(lake):
    headquarters = [
        (JAN, "b0", "b", B, "1", "8"),
        (JAN, "b1", "b", C, "1", "8"),
        (JAN, "c0", "c", C, "1", "2"),
    ]
    branches = [(JAN, f"{company}9", company, A, "2", "2") for company in "bccd"]
    columns = "data cnpj cnpj_basico id_municipio identificador_matriz_filial situacao_cadastral"
    tables = lake(
        cnpj_estabelecimentos=make_partial_rows(
            columns, *headquarters, *branches, (JUN, "d0", "d", B, "1", "8")
        )
    )
    assert_same_rows(
        queries.outside_control(*tables),
        [(JAN, A, 3, 0, 2, 1, B), (JAN, C, 1, 1, 0, 0, None)],
    )


def test_cohort_matches_companies_per_snapshot_and_tax_regimes_across_snapshots(lake):
    establishments = [
        (JAN, "1", A),
        (JAN, "1", A),
        (JUN, "1", B),
        (None, "2", A),
        (JAN, None, A),
        (JAN, "3", f"{A} "),
    ]
    tables = lake(
        municipios=[(1, A)],
        cnpj_estabelecimentos=make_partial_rows(
            "data cnpj_basico id_municipio", *establishments
        ),
        cnpj_empresas=make_partial_rows(
            "data cnpj_basico", (JAN, "1"), *(row[:2] for row in establishments)
        ),
        cnpj_simples=make_partial_rows(
            "cnpj_basico opcao_mei", ("1", 0), ("1", 1), ("2", 1), ("3", 1), (None, 1)
        ),
    )
    assert_same_rows(
        queries.cohort_companies(*tables).select("data", "cnpj_basico"),
        [(JAN, "1")] * 3,
    )
    assert_same_rows(
        queries.cohort_tax_regimes(*tables).select("cnpj_basico", "opcao_mei"),
        [("1", 0), ("1", 1)],
    )


def test_successions_match_brute_force_for_many_establishments_at_one_site(lake):
    rng, lifecycles = random.Random(0), []
    for number in range(400):
        opened_on = date(2000, 1, 1) + timedelta(73 * rng.randrange(120))
        closed_on = rng.choice(
            [None, None, opened_on, opened_on + timedelta(73 * rng.randrange(4))]
        )
        lifecycles.append(
            (f"{number:03d}", rng.choices("abc", [6, 1, 1])[0], opened_on, closed_on)
        )

    expected = {}
    for cnpj, company, opened_on, _ in sorted(
        lifecycles, key=lambda lifecycle: lifecycle[2]
    ):
        closures = [
            (other_cnpj, end)
            for other_cnpj, owner, start, end in lifecycles
            if end and owner != company and start < opened_on
        ]
        candidates = [
            ((opened_on - end).days, other_cnpj) for other_cnpj, end in closures
        ]
        gap_days, predecessor = min(
            (pair for pair in candidates if 0 <= pair[0] <= 365), default=(None, None)
        )
        expected[cnpj] = (
            cnpj,
            opened_on,
            predecessor,
            gap_days,
            *(expected[predecessor][4:] if predecessor else (cnpj, opened_on)),
        )

    site = {
        "data": DEC,
        "cep": "01001000",
        "cnae_fiscal_principal": "4711301",
        "situacao_cadastral": "8",
    }
    rows = [
        site | row
        for row in make_partial_rows(
            "cnpj cnpj_basico data_inicio_atividade data_situacao_cadastral",
            *lifecycles,
        )
    ]
    rows.append(rows[0] | {"cnpj": "no postcode", "cep": "1001000"})
    assert {0, 365} <= {row[3] for row in expected.values()}
    assert_same_rows(
        queries.establishment_successions(*lake(cnpj_estabelecimentos=rows)),
        expected.values(),
    )


def test_disk_use_counts_duplicate_files_only_within_each_store(lake):
    files = [
        (1, "a", b"123"),
        (1, "b.tmp", b"123"),
        (1, "c.TMP", b"12"),
        (1, "d", b""),
        (1, "e", b""),
    ]
    files += [(2, "a", b"123")]
    rows = [
        (store_id, path, utc_timestamp(f"2025-01-0{day}"), content)
        for day, (store_id, path, content) in enumerate(files, 1)
    ]
    assert_same_rows(
        store_disk_use(*lake(arquivos=rows)),
        [
            (1, 5, 8, 1, 3, 2, 3, utc_timestamp("2025-01-05")),
            (2, 1, 3, 0, 0, 0, 0, utc_timestamp("2025-01-06")),
        ],
    )
