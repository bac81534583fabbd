"""Labour market areas: groups of municipalities connected by workplace location. They are well suited as cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, struct

from recorte.functions.codes import is_municipality_code
from recorte.operators.graph import connected_components, with_component_size
from recorte.workspace import materialize


def labour_market_areas(links: DataFrame) -> DataFrame:
    """Return each municipality with its most common external workplace (`dominant`) and its labour market `area`.

    Areas are the connected components of the dominant-workplace graph, identified by their smallest code. A
    municipality with only inbound workers that is not the dominant workplace of any other forms its own area.
    """
    origin = col("id_municipio")
    workplace = col("id_municipio_trabalho")
    flows = materialize(
        links.filter(
            is_municipality_code(origin)
            & is_municipality_code(workplace)
            & (origin != workplace)
        )
        .groupBy(origin.alias("src"), workplace.alias("dst"))
        .count()
    )
    dominant_edges = flows.groupBy("src").agg(
        min_by("dst", struct(-col("count"), "dst")).alias("dst")
    )
    nodes = flows.select(explode(array("src", "dst")).alias("node")).distinct()
    node_components = nodes.join(connected_components(dominant_edges), "node", "left")
    areas = node_components.withColumn("component", coalesce("component", "node"))
    return (
        with_component_size(areas)
        .join(dominant_edges.toDF("node", "dominant"), "node", "left")
        .select("node", "dominant", "component", "size")
        .toDF("id_municipio", "dominant", "area", "area_size")
    )
