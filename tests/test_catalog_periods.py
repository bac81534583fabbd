"""Tests for discovering the periods of catalog tables from registered partitions and Parquet footers."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recorte.datasets import EMPLOYMENT_LINKS
from recorte.sources.tables import Sources


def write_footer_only_file(folder, *codes: str) -> None:
    """Write a Parquet file with a valid footer and corrupt data pages, so that reading any record fails."""
    folder.mkdir(parents=True)
    path = folder / "part.parquet"
    pq.write_table(pa.table({"id_municipio": pa.array(codes, pa.string())}), path)
    data = path.read_bytes()
    footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    path.write_bytes(data[:4] + b"\xff" * (footer_offset - 4) + data[footer_offset:])


@pytest.fixture
def table(spark, tmp_path):
    """Create a table where 2020 and 2021 have rows, 2022 an empty file, 2023 no file and 2024 unregistered data."""
    name = f"links_{uuid.uuid4().hex}"
    root = tmp_path / "the links"
    for year, codes in {
        2020: ["3550308"],
        2021: ["3550308", "2927408"],
        2022: [],
        2024: ["2927408"],
    }.items():
        write_footer_only_file(root / f"ano={year}", *codes)
    spark.sql(
        f"CREATE TABLE {name} (id_municipio string) USING parquet PARTITIONED BY (ano int) LOCATION '{root}'"
    )
    spark.sql(
        f"ALTER TABLE {name} ADD {' '.join(f'PARTITION (ano={year})' for year in range(2020, 2024))}"
    )
    yield name
    spark.sql(f"DROP TABLE {name}")


def make_catalog_sources(spark, table_name: str) -> Sources:
    return Sources(spark, locations={EMPLOYMENT_LINKS.table: table_name})


def get_calendar_years(sources: Sources) -> set[int]:
    return {
        row.ano for row in sources.calendar(EMPLOYMENT_LINKS).select("ano").collect()
    }


def test_lists_only_registered_non_empty_partitions(spark, table):
    assert sorted(
        make_catalog_sources(spark, table).listed_periods(EMPLOYMENT_LINKS)
    ) == ["2020", "2021"]
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (ano=2020)")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (ano=2024)")
    assert sorted(
        make_catalog_sources(spark, f"default.{table}").listed_periods(EMPLOYMENT_LINKS)
    ) == ["2021", "2024"]


@pytest.mark.parametrize("folder", ["elsewhere/ano=2019", "the links/ano=2018"])
def test_partition_with_custom_location_uses_catalog_period(
    spark, table, tmp_path, folder
):
    write_footer_only_file(tmp_path / folder, "3550308")
    spark.sql(
        f"ALTER TABLE {table} ADD PARTITION (ano=2019) LOCATION '{tmp_path / folder}'"
    )
    sources = make_catalog_sources(spark, table)
    assert sources.listed_periods(EMPLOYMENT_LINKS) is None
    assert get_calendar_years(sources) == {2019, 2020, 2021}


def test_view_is_scanned_because_it_may_filter_partitions(spark, table):
    spark.table(table).filter("ano > 2020").createTempView(f"{table}_recent")
    assert get_calendar_years(make_catalog_sources(spark, f"{table}_recent")) == {2021}


def test_table_without_partitions_has_no_periods(spark, table):
    spark.sql(
        f"ALTER TABLE {table} DROP {', '.join(f'PARTITION (ano={year})' for year in range(2020, 2024))}"
    )
    assert get_calendar_years(make_catalog_sources(spark, table)) == set()
