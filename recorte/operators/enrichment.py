"""Enrich registered establishments with company and tax-regime attributes."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    lit,
)

from recorte.datasets import REGISTRY
from recorte.frames import (
    column,
    unique_column_name,
    all_not_null,
    rename_conflicting_columns,
    require_columns,
)
from recorte.functions.periods import SNAPSHOTS
from recorte.operators.bloom import BloomFilter
from recorte.operators.skew import (
    hot_key_condition,
    rows_per_task,
    salted_join,
    salt_for_joins,
)
from recorte.sources.tables import COMPANIES_TABLE, TAX_REGIMES_TABLE
from recorte.workspace import fits_broadcast, materialize

COMPANY_KEY = ["cnpj_basico", "data"]
TAX_KEY = ["cnpj_basico"]
# Joining on company alone compares each row with every snapshot of that company. This caps those comparisons.
MAX_COMPARED_SNAPSHOTS = 256

# Attributes added to each establishment, in output column order.
COMPANY_ATTRIBUTES = [
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "ente_federativo",
    "capital_social",
    "porte",
]
TAX_ATTRIBUTES = [
    "opcao_simples",
    "data_opcao_simples",
    "data_exclusao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "data_exclusao_mei",
]


@dataclass(frozen=True, eq=False)
class LookupSpec:
    """A national lookup `table`, its join `key`, and the `attributes` it adds to establishments."""

    table: str
    key: list[str]
    attributes: list[str]

    @property
    def is_dated(self) -> bool:
        """Whether the table has snapshots."""
        return "data" in self.key

    def narrowed(self, rows: DataFrame) -> DataFrame:
        """Select the key and attribute columns of the lookup table's `rows`, dropping rows with a null key."""
        column_names = [*self.key, *self.attributes]
        return (
            require_columns(rows, column_names, self.table)
            .select(*column_names)
            .filter(all_not_null(*self.key))
        )

    def in_order(self, rows: DataFrame, joined: DataFrame) -> DataFrame:
        """Select the original columns of `rows` from `joined`, followed by the attributes."""
        return joined.select(*map(column, rows.columns), *self.attributes)


COMPANY_LOOKUP = LookupSpec(COMPANIES_TABLE, COMPANY_KEY, COMPANY_ATTRIBUTES)
TAX_LOOKUP = LookupSpec(TAX_REGIMES_TABLE, TAX_KEY, TAX_ATTRIBUTES)
LOOKUPS = (COMPANY_LOOKUP, TAX_LOOKUP)


def get_company_keys(establishments: DataFrame) -> DataFrame:
    """Return the distinct non-null (company, snapshot) keys in `establishments`."""
    return (
        establishments.filter(all_not_null(*COMPANY_KEY))
        .select(*COMPANY_KEY)
        .distinct()
    )


def add_attributes(
    rows: DataFrame,
    tables: Mapping[LookupSpec, DataFrame],
    is_hot: Column | None = None,
    by_company: bool = False,
) -> DataFrame:
    """Left-join the attributes from each of `tables` in order. Unmatched rows get nulls; multiple matches fan out.

    Companies matching `is_hot` are salted. Hot keys in a lookup table are also salted, in that join and later ones.
    With `by_company`, `tables` must contain both national tables, and `rows` is shuffled once for both joins. This
    requires matching key types on all sides and no hot keys in the company table; otherwise each join shuffles.
    """
    tables = {lookup: lookup.narrowed(table) for lookup, table in tables.items()}
    hot_conditions = {
        lookup: hot_key_condition(table, lookup.key) for lookup, table in tables.items()
    }
    key_types_match = all(
        rows.select(*lookup.key).dtypes == table.select(*lookup.key).dtypes
        for lookup, table in tables.items()
    )
    if by_company and key_types_match and hot_conditions[COMPANY_LOOKUP] is None:
        return _join_by_company(
            rows,
            tables[COMPANY_LOOKUP],
            tables[TAX_LOOKUP],
            is_hot,
            hot_conditions[TAX_LOOKUP],
        )
    for join_number, (lookup, table) in enumerate(tables.items(), start=1):
        rows, is_hot_in_lookup = (
            rename_conflicting_columns(rows, lookup.attributes),
            hot_conditions[lookup],
        )
        rows = lookup.in_order(
            rows, salted_join(rows, table, lookup.key, "left", is_hot, is_hot_in_lookup)
        )
        if is_hot_in_lookup is not None and join_number < len(tables):
            is_fanned_out = hot_key_condition(table, TAX_KEY)
            is_hot = is_fanned_out if is_hot is None else is_hot | is_fanned_out
    return rows


def _join_by_company(
    rows: DataFrame,
    companies: DataFrame,
    tax_regimes: DataFrame,
    is_hot: Column | None,
    is_hot_in_tax: Column | None,
) -> DataFrame:
    """Left-join both tables on the same key (company and salt) so the second join does not reshuffle `rows`."""
    attributes = [*COMPANY_ATTRIBUTES, *TAX_ATTRIBUTES]
    rows, join_key = rename_conflicting_columns(rows, attributes), TAX_KEY
    left_columns = rows.columns
    if is_hot is not None:
        join_key = [*join_key, unique_column_name("_piece", left_columns)]
        rows, (companies, tax_regimes) = salt_for_joins(
            rows, [companies, tax_regimes], is_hot, join_key[-1]
        )
    right_aliases = {
        name: unique_column_name(f"_company_{name}", left_columns)
        for name in [*join_key, "data"]
    }
    # Use `between` because an equality would make the snapshot a join key, and Spark partitions by all join keys.
    same_snapshot = col("data").between(
        col(right_aliases["data"]), col(right_aliases["data"])
    )
    same_company = [col(name) == col(right_aliases[name]) for name in join_key]
    rows = rows.join(
        companies.withColumnsRenamed(right_aliases),
        [*same_company, same_snapshot],
        "left",
    )
    joined = salted_join(
        rows.drop(*right_aliases.values()),
        tax_regimes,
        join_key,
        "left",
        hot_right=is_hot_in_tax,
    )
    return joined.select(*map(column, left_columns), *attributes)


def add_company(
    establishments: DataFrame, companies: DataFrame, is_hot: Column | None = None
) -> DataFrame:
    """Add company attributes from the same snapshot only. Unmatched rows get nulls; multiple matches fan out."""
    return add_attributes(establishments, {COMPANY_LOOKUP: companies}, is_hot)


def add_tax_regime(
    establishments: DataFrame, tax_regimes: DataFrame, is_hot: Column | None = None
) -> DataFrame:
    """Add tax-regime attributes, which do not vary by snapshot. Unmatched rows get nulls; multiple matches fan out."""
    return add_attributes(establishments, {TAX_LOOKUP: tax_regimes}, is_hot)


class CompanyKeyStats:
    """Establishment row counts per company and snapshot, computed once to choose a join strategy."""

    def __init__(self, establishments: DataFrame):
        require_columns(establishments, COMPANY_KEY, REGISTRY.table)
        self.keys = materialize(
            establishments.groupBy(*COMPANY_KEY).agg(count("*").alias("rows"))
        )
        snapshot_aggs = [
            count("*").alias("keys"),
            F.sum("rows").alias("rows"),
            F.max("rows").alias("most"),
        ]
        self._snapshots = (
            self.keys.groupBy(SNAPSHOTS.label().alias("label"))
            .agg(*snapshot_aggs)
            .collect()
        )
        self.labels = sorted(
            snapshot.label for snapshot in self._snapshots if snapshot.label
        )
        self.size = sum(snapshot["keys"] for snapshot in self._snapshots)

    def is_chain(self) -> Column | None:
        """Return a condition matching company keys, including null, that have too many rows for one task.

        Return None if the per-snapshot statistics rule out any such hot key.
        """
        max_rows = rows_per_task(
            self.keys.sparkSession, sum(snapshot.rows for snapshot in self._snapshots)
        )
        if sum(snapshot.most for snapshot in self._snapshots) <= max_rows:
            return None
        company_key = coalesce(col("cnpj_basico").cast("string"), lit(""))
        row_counts = self.keys.groupBy(company_key.alias("company")).agg(
            F.sum("rows").alias("rows")
        )
        return company_key.isin(
            [row.company for row in row_counts.filter(col("rows") > max_rows).collect()]
        )

    def reduce(self, table: DataFrame, lookup: LookupSpec) -> DataFrame:
        """Filter a national table at scan time to the companies present in the establishments.

        The result is exact if the keys fit in a broadcast. Otherwise a Bloom filter is used, allowing false positives.
        """
        table = lookup.narrowed(table).filter(
            SNAPSHOTS.among(self.labels) if lookup.is_dated else lit(True)
        )
        if fits_broadcast(self.size):
            return table.join(broadcast(self.keys), lookup.key, "left_semi")
        return self._companies.reduce(table)

    @cached_property
    def _companies(self) -> BloomFilter:
        # Each company is a single Bloom filter key, regardless of how many snapshots it appears in.
        company_count = self.keys.agg(approx_count_distinct("cnpj_basico")).first()[0]
        return BloomFilter(self.keys, TAX_KEY, company_count)


def enrich(
    establishments: DataFrame, companies: DataFrame, tax_regimes: DataFrame
) -> DataFrame:
    """Return the establishment columns followed by the six company and six tax attributes.

    Only the matching company snapshots are read, and both national tables are filtered to the relevant companies
    before any shuffle. The establishments are shuffled once for both joins. Hot keys, whether from a large chain or
    from heavy duplication in a national table, are salted across multiple tasks.
    """
    key_stats = CompanyKeyStats(establishments)
    tables = zip(LOOKUPS, (companies, tax_regimes), strict=True)
    filtered_tables = {
        lookup: key_stats.reduce(table, lookup) for lookup, table in tables
    }
    by_company = len(key_stats.labels) <= MAX_COMPARED_SNAPSHOTS
    return add_attributes(
        establishments, filtered_tables, key_stats.is_chain(), by_company
    )
