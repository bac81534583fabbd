"""Build and parse cell file names, such as `novo_caged_lote03_2023_01.parquet`.

Dataset-specific expressions determine each row's dataset from its `tipo` column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_extract,
    split,
    translate,
    when,
)

from recorte.datasets import DATASETS, MOVEMENTS, Dataset, map_by_dataset
from recorte.functions.periods import MONTHS, SNAPSHOTS, YEARS
from recorte.functions.text import full_match, zero_pad

# Regex for the period part of a file name, by grain.
PERIOD_PATTERNS = {
    YEARS: "[0-9]{4}",
    MONTHS: "[0-9]{4}_[0-9]{2}",
    SNAPSHOTS: "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
TWO_DIGITS = "[0-9]{2}"
ANY_BATCH = "[0-9]{2}|[1-9][0-9]{2,8}"
BATCH_PERIOD_PATTERN = r"_lote([0-9]+)_(.+)\.parquet\z"


def cell_name() -> Column:
    """Build a cell's file name from `tipo`, `lote` and `periodo`. The batch is zero-padded to at least two digits."""
    period = when(
        col("tipo") == MOVEMENTS.tipo, translate("periodo", "-", "_")
    ).otherwise(col("periodo"))
    prefix = map_by_dataset(lambda dataset: f"{dataset.file_prefix}_lote")
    return concat(prefix, zero_pad(col("lote"), 2), lit("_"), period, lit(".parquet"))


def cell_path() -> Column:
    """Build a cell's path relative to the store root, for stores with one file per cell."""
    return concat(map_by_dataset(lambda dataset: f"{dataset.folder}/"), cell_name())


def _name_pattern(dataset: Dataset, batch_pattern: str) -> str:
    prefixes = "|".join(
        other.file_prefix for other in DATASETS if other.base == dataset.base
    )
    return rf"(?:{prefixes})_lote(?:{batch_pattern})_{PERIOD_PATTERNS[dataset.grain]}\.parquet"


def is_valid_cell_name(file_name: Column, batch_pattern: str = TWO_DIGITS) -> Column:
    """Check whether a file name matches the cell naming pattern of its dataset.

    Only the format is validated: month 13 passes, the batch must match `batch_pattern`, and the two annual datasets
    accept each other's names.
    """
    return map_by_dataset(
        lambda dataset: full_match(file_name, _name_pattern(dataset, batch_pattern))
    )


def parse_batch_number(file_name: Column) -> Column:
    """Extract the batch number from a cell's file name."""
    return regexp_extract(file_name, BATCH_PERIOD_PATTERN, 1).try_cast("int")


def parse_period_label(file_name: Column) -> Column:
    """Extract the period label from a cell's file name."""
    return translate(regexp_extract(file_name, BATCH_PERIOD_PATTERN, 2), "_", "-")


def period_fields() -> dict[str, Column]:
    """Split `periodo` into `ano`, `mes` and `snapshot` columns, each null where it does not apply."""
    is_snapshot = map_by_dataset(lambda dataset: dataset.grain is SNAPSHOTS)
    parts = when(~is_snapshot, split("periodo", "-"))
    return {
        "ano": get(parts, 0).try_cast("int"),
        "mes": get(parts, 1).try_cast("int"),
        "snapshot": when(is_snapshot, col("periodo")),
    }
