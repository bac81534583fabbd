"""Ownership analyses: head office locations, the branch-to-head-office graph, and groups of related companies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from recorte.frames import filter_latest_period, all_not_null, sum_where
from recorte.functions.codes import BRANCH, HEAD_OFFICE, is_active_establishment
from recorte.functions.text import strip
from recorte.operators.graph import connected_components, page_rank, with_component_size
from recorte.operators.skew import join_lookup
from recorte.workspace import materialize

# A contact shared by more companies than this indicates an accountant or a placeholder, not common ownership.
MAX_COMPANIES_PER_CONTACT = 10


def _has_role(role: str) -> Column:
    return col("identificador_matriz_filial") == role


def compute_outside_control(establishments: DataFrame) -> DataFrame:
    """Count active establishments per snapshot and municipality by head office location: local, external or unknown.

    A company's `seat` is the lowest municipality code among its head offices in that snapshot, active or not.
    `main_seat` is the external seat that controls the most establishments. Rows are pre-aggregated by company and
    municipality before the seat is resolved, so a large chain contributes at most one row per municipality.
    """
    group_cols = ["data", "id_municipio"]
    company_locations = (
        establishments.filter(all_not_null(*group_cols, "cnpj", "cnpj_basico"))
        .filter(is_active_establishment() | _has_role(HEAD_OFFICE))
        .groupBy(*group_cols, "cnpj_basico")
        .agg(
            count_distinct(when(is_active_establishment(), col("cnpj"))).alias(
                "active"
            ),
            bool_or(_has_role(HEAD_OFFICE)).alias("has_head_office"),
        )
    )
    company_window = Window.partitionBy("data", "cnpj_basico")
    counts_by_head_office = (
        company_locations.withColumn(
            "seat",
            F.min(when(col("has_head_office"), col("id_municipio"))).over(
                company_window
            ),
        )
        .filter(col("active") > 0)
        .groupBy(*group_cols, "seat")
        .agg(F.sum("active").alias("active"))
    )
    head_office_location = col("seat")
    active_count = col("active")
    is_external = head_office_location != col("id_municipio")
    return counts_by_head_office.groupBy(*group_cols).agg(
        F.sum(active_count).alias("units"),
        sum_where(~is_external, "active").alias("seat_here"),
        sum_where(is_external, "active").alias("seat_elsewhere"),
        sum_where(head_office_location.isNull(), "active").alias("seat_unknown"),
        min_by(
            head_office_location,
            when(is_external, struct(-active_count, head_office_location)),
        ).alias("main_seat"),
    )


def compute_municipality_pagerank(establishments: DataFrame) -> DataFrame:
    """Compute municipality PageRank for the latest snapshot, with edges from active branches to their head offices."""
    active_establishments = materialize(
        filter_latest_period(establishments, "data")
        .filter(
            is_active_establishment()
            & all_not_null("cnpj", "cnpj_basico", "id_municipio")
        )
        .select("cnpj", "cnpj_basico", "id_municipio", "identificador_matriz_filial")
    )
    head_offices = (
        active_establishments.filter(_has_role(HEAD_OFFICE))
        .groupBy("cnpj_basico")
        .agg(F.min("id_municipio").alias("dst"))
    )
    edges = (
        join_lookup(
            active_establishments.filter(_has_role(BRANCH)),
            head_offices,
            ["cnpj_basico"],
        )
        .filter(col("id_municipio") != col("dst"))
        .groupBy(col("id_municipio").alias("src"), "dst")
        .agg(count_distinct("cnpj").alias("weight"))
    )
    nodes = materialize(
        active_establishments.select(col("id_municipio").alias("node")).distinct()
    )
    return page_rank(nodes, edges).withColumnRenamed("node", "id_municipio")


def find_business_groups(establishments: DataFrame) -> DataFrame:
    """Find connected components of companies that share e-mail addresses or phone numbers in the latest snapshot.

    `group_id` is the lowest company ID in the group. Companies that share a contact are each linked to the lowest ID
    among them, so the edge count per contact is linear rather than quadratic.
    """
    normalized_contacts = array(
        lower(strip("email")), regexp_replace("telefone", "[^0-9]+", "")
    )
    contact_key = ["kind", "contact"]
    company_contacts = materialize(
        filter_latest_period(establishments, "data")
        .filter(all_not_null("cnpj_basico"))
        .select(
            col("cnpj_basico").alias("src"),
            posexplode(normalized_contacts).alias(*contact_key),
        )
        .filter(col("contact") != "")
        .distinct()
    )
    shared_contacts = (
        company_contacts.groupBy(*contact_key)
        .agg(count("*").alias("companies"), F.min("src").alias("dst"))
        .filter(col("companies").between(2, MAX_COMPANIES_PER_CONTACT))
    )
    groups = with_component_size(
        connected_components(
            join_lookup(company_contacts, shared_contacts, contact_key)
        )
    )
    return groups.select("node", "component", "size").toDF(
        "cnpj_basico", "group_id", "group_size"
    )
