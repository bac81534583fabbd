"""Definitions of the four extractable datasets and their locations in a store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from recorte.functions.periods import MONTHS, SNAPSHOTS, YEARS, Grain

RECORDS_FOLDER = "dados/processado"
CONTROL_FOLDER = "dados/controle"


@dataclass(frozen=True)
class Dataset:
    """Dataset metadata: the names used in logs and reports, the source table, and the location in a store."""

    base: str
    tipo: str
    title: str
    table: str
    grain: Grain
    folder: str
    file_prefix: str


EMPLOYMENT_LINKS = Dataset(
    base="RAIS",
    tipo="vinculos",
    title="RAIS vinculos",
    table="rais_vinculos",
    grain=YEARS,
    folder=f"{RECORDS_FOLDER}/rais/vinculos",
    file_prefix="rais_vinculos",
)
EMPLOYERS = Dataset(
    base="RAIS",
    tipo="estabelecimentos",
    title="RAIS estabelecimentos",
    table="rais_estabelecimentos",
    grain=YEARS,
    folder=f"{RECORDS_FOLDER}/rais/estabelecimentos",
    file_prefix="rais_estabelecimentos",
)
MOVEMENTS = Dataset(
    base="Novo CAGED",
    tipo="movimentacao",
    title="Novo CAGED",
    table="caged_movimentacao",
    grain=MONTHS,
    folder=f"{RECORDS_FOLDER}/caged",
    file_prefix="novo_caged",
)
REGISTRY = Dataset(
    base="CNPJ",
    tipo="snapshot",
    title="CNPJ",
    table="cnpj_estabelecimentos",
    grain=SNAPSHOTS,
    folder=f"{RECORDS_FOLDER}/cnpj",
    file_prefix="cnpj",
)

# Datasets are extracted, validated and indexed in this order.
DATASETS = (EMPLOYMENT_LINKS, EMPLOYERS, MOVEMENTS, REGISTRY)


def map_by_dataset(value_fn: Callable[[Dataset], Column | str | int]) -> Column:
    """Build a CASE expression that returns `value_fn(dataset)` for the dataset named by each row's `tipo`."""
    first, *others = DATASETS
    case_expr = when(col("tipo") == first.tipo, value_fn(first))
    for dataset in others:
        case_expr = case_expr.when(col("tipo") == dataset.tipo, value_fn(dataset))
    return case_expr
