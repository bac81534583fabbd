"""Join cardinality and key uniqueness checks for the three registry tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from recorte.frames import column, unique_column_name, all_not_null, sum_where
from recorte.operators.enrichment import COMPANY_KEY, TAX_KEY


def audit_registry_joins(
    establishments: DataFrame, companies: DataFrame, tax_regimes: DataFrame
) -> DataFrame:
    """Count, per snapshot, the establishment rows with zero or multiple matches and the rows enrichment would produce.

    Each table is pre-aggregated by join key, so a company with many establishments joins as one row, avoiding fan-out.
    """

    def count_by_key(table: DataFrame, key: list[str], count_column: str) -> DataFrame:
        return table.groupBy(*key).agg(count("*").alias(count_column))

    company_rows = col("company_rows")
    tax_rows = col("tax_rows")
    return (
        count_by_key(
            establishments.filter(col("data").isNotNull()), COMPANY_KEY, "rows"
        )
        .join(count_by_key(companies, COMPANY_KEY, "company_rows"), COMPANY_KEY, "left")
        .join(count_by_key(tax_regimes, TAX_KEY, "tax_rows"), TAX_KEY, "left")
        .fillna(0, ["company_rows", "tax_rows"])
        .groupBy("data")
        .agg(
            F.sum("rows").alias("linhas"),
            sum_where(company_rows == 0, "rows").alias("no_company"),
            sum_where(company_rows > 1, "rows").alias("many_companies"),
            sum_where(tax_rows == 0, "rows").alias("no_tax"),
            sum_where(tax_rows > 1, "rows").alias("many_tax"),
            F.sum(
                col("rows")
                * greatest(company_rows, lit(1))
                * greatest(tax_rows, lit(1))
            ).alias("enriched_rows"),
        )
    )


def count_key_conflicts(table: DataFrame, key: str) -> DataFrame:
    """Count, per snapshot, the distinct values of `key`, the duplicated ones, and those with conflicting rows.

    Exact duplicates can be dropped before a join; conflicts need a resolution rule or a report to the publisher.
    """
    count_column = unique_column_name("copies", table.columns)
    return (
        table.filter(all_not_null("data", key))
        .groupBy(*map(column, table.columns))
        .agg(count("*").alias(count_column))
        .groupBy("data", key)
        .agg(count("*").alias("variants"), F.sum(count_column).alias("rows"))
        .groupBy(lit(key).alias("key"), "data")
        .agg(
            count("*").alias("keys"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if(col("variants") > 1).alias("conflicting_keys"),
            F.sum(col("rows") - 1).alias("surplus_rows"),
        )
    )
