"""Extract the records for selected municipalities and periods from a source in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from recorte.datasets import Dataset
from recorte.frames import rename_conflicting_columns
from recorte.operators.cohort import Cohort

# A cell is an output partition: the records of one dataset for one period and one batch.
CELL_KEY = ["periodo", "lote"]
CURRENT_REGIME = "novo_caged"


def select_slice(
    records: DataFrame, dataset: Dataset, cohort: Cohort, labels: Sequence[str]
) -> DataFrame:
    """Filter records to the cohort and the given periods, keeping all columns and duplicates."""
    return cohort.restrict(records.filter(dataset.grain.among(labels)))


def assign_cells(records: DataFrame, dataset: Dataset, cohort: Cohort) -> DataFrame:
    """Return the cohort's records that have a known period, with `lote` and `periodo` columns added.

    Source columns with conflicting names are renamed to `lote_origem` and `periodo_origem`.
    """
    dated_records = rename_conflicting_columns(records, CELL_KEY).filter(
        dataset.grain.is_known()
    )
    return cohort.route(dated_records).withColumn("periodo", dataset.grain.label())


def tag_regime(movements: DataFrame) -> DataFrame:
    """Tag movements as the series that began in 2020, to avoid accidentally combining them with the older series."""
    return movements.withColumn("regime_caged", lit(CURRENT_REGIME))
