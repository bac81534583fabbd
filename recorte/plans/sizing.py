"""Estimate how many source bytes an extract has to read."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lit,
    when,
)

from recorte.datasets import DATASETS, REGISTRY, Dataset
from recorte.errors import SourceError
from recorte.frames import create_local_df, union_all
from recorte.functions.sizes import UNKNOWN_SIZE_LABEL, format_size, sum_if_all_known
from recorte.operators.cohort import Cohort
from recorte.operators.zones import find_scanned_zones
from recorte.sources.files import read_row_group_metadata
from recorte.sources.tables import (
    BLOCKS_TABLE,
    COMPANIES_TABLE,
    TAX_REGIMES_TABLE,
    Sources,
)
from recorte.workspace import materialize, spread

# Maps each dated table to the dataset whose extract reads it. The tax regimes table has no date and is read in full.
DATASET_TYPE_BY_TABLE = {
    **{dataset.table: dataset.tipo for dataset in DATASETS},
    COMPANIES_TABLE: REGISTRY.tipo,
}


def _with_dated_bytes(periods: DataFrame, blocks: DataFrame) -> DataFrame:
    dataset_type = create_map(
        *(lit(name) for pair in DATASET_TYPE_BY_TABLE.items() for name in pair)
    )[col("tabela")]
    sizes = blocks.groupBy(dataset_type.alias("tipo"), "periodo").agg(
        sum_if_all_known("tamanho_bytes").alias("bytes"), count("*").alias("blocks")
    )
    dated_bytes = when(col("blocks").isNull(), 0).otherwise(col("bytes"))
    return periods.join(sizes, ["tipo", "periodo"], "left").withColumn(
        "bytes", dated_bytes
    )


def _undated_bytes(blocks: DataFrame) -> Column:
    tax_bytes = (
        blocks.filter(col("tabela") == TAX_REGIMES_TABLE)
        .agg(sum_if_all_known("tamanho_bytes"))
        .scalar()
    )
    return when(col("tipo") == REGISTRY.tipo, tax_bytes).otherwise(0)


def estimate_bytes_by_period(periods: DataFrame, blocks: DataFrame) -> DataFrame:
    """Use the block catalog to estimate the bytes to read each period individually, with a running total.

    A block of unknown size makes its period's estimate null, along with the running total from that period onward.
    """
    size = col("bytes_estimados")
    running_window = Window.partitionBy("tipo").orderBy("ordinal")
    sized_periods = _with_dated_bytes(periods, blocks).withColumn(
        "bytes_estimados", col("bytes") + _undated_bytes(blocks)
    )
    return sized_periods.select(
        "tipo",
        "periodo",
        size,
        format_size(size).alias("gb_estimados"),
        when(
            bool_and(size.isNotNull()).over(running_window),
            F.sum(size).over(running_window),
        ).alias("running_bytes"),
    )


def estimate_bytes_by_dataset(
    periods: DataFrame, blocks: DataFrame, *keys: str
) -> DataFrame:
    """Return the period count and the bytes to read all `periods` per `keys` and `tipo`, counting each block once."""
    totals = (
        _with_dated_bytes(periods, blocks)
        .groupBy(*keys, "tipo")
        .agg(count("*").alias("periods"), sum_if_all_known("bytes").alias("bytes"))
    )
    return totals.select(
        *keys,
        "tipo",
        "periods",
        (col("bytes") + _undated_bytes(blocks)).alias("bytes_estimados"),
    )


def _build_periods_df(
    sources: Sources, dataset: Dataset, labels: Sequence[str]
) -> DataFrame:
    periods = create_local_df(
        sources.spark,
        "periodo string, ordinal long",
        periodo=labels,
        ordinal=range(len(labels)),
    )
    return periods.withColumn("tipo", lit(dataset.tipo))


def _list_table_files(table: DataFrame, period: Column) -> DataFrame | None:
    """Return a table's distinct `periodo`, `file_path` and `file_size` rows, or None if it is not file-based."""
    try:
        rows = table.select(
            period.alias("periodo"), table.metadataColumn("_metadata").alias("file")
        )
    except AnalysisException:
        return None
    return rows.select("periodo", "file.file_path", "file.file_size").distinct()


def _summarize_scanned_row_groups(
    files: DataFrame, cohort: Cohort, *group_columns: str
) -> DataFrame:
    """Return the `blocks`, `linhas` and `bytes` of row groups whose range contains a cohort code, per `group_columns`.

    A file without usable footer statistics counts as one block with an unknown row count that may contain any code.
    """
    file_metadata = spread(files, "file_path").withColumn(
        "groups", read_row_group_metadata(col("file_path"), col("file_size"))
    )
    zones = materialize(file_metadata.select("periodo", "file_path", inline("groups")))
    reads = cohort.members.groupBy(*group_columns).agg(
        collect_list("id_municipio").alias("keys")
    )
    return find_scanned_zones(reads, zones, ["linhas", "bytes"])


def estimate_cell_reads(
    sources: Sources, dataset: Dataset, labels: Sequence[str], cohort: Cohort
) -> DataFrame:
    """Estimate the `row_groups`, `linhas` and `bytes` scanned to read each cell (`lote`, `periodo`) individually.

    Each batch's codes are range-joined against the statistics in the source's file footers. A batch scans few row
    groups if the source is sorted by municipality, and all of them if it is unsorted. Cells that scan no row groups
    are omitted, as are the registry's enrichment tables.
    """
    files = _list_table_files(
        sources.records(dataset).filter(dataset.grain.among(labels)),
        dataset.grain.label(),
    )
    if files is None:
        raise SourceError(
            f"{dataset.table} is not a table of files, so what a read of it opens is unknown."
        )
    by_cell = _summarize_scanned_row_groups(files, cohort, "lote").groupBy(
        "lote", "periodo"
    )
    sum_exprs = (sum_if_all_known(name).alias(name) for name in ("linhas", "bytes"))
    return by_cell.agg(F.sum("blocks").alias("row_groups"), *sum_exprs)


def _list_source_files(
    sources: Sources, dataset: Dataset, labels: Sequence[str], cohort: Cohort | None
) -> DataFrame | None:
    """List each source `file_path` and its bytes to read (`file_size`) per `periodo`, which is null for tax regimes."""
    period_filter = dataset.grain.among(labels)
    period = dataset.grain.label()
    file_listings = [
        _list_table_files(sources.records(dataset).filter(period_filter), period)
    ]
    if dataset is REGISTRY:
        file_listings.append(
            _list_table_files(sources.companies.filter(period_filter), period)
        )
        file_listings.append(
            _list_table_files(sources.tax_regimes, lit(None).cast("string"))
        )
    if any(files is None for files in file_listings):
        return None
    if cohort is not None:
        scanned_by_file = _summarize_scanned_row_groups(
            file_listings[0], cohort
        ).groupBy("periodo", "file_path")
        file_listings[0] = scanned_by_file.agg(F.sum("bytes").alias("file_size"))
    return union_all(file_listings)


def estimate_bytes(
    sources: Sources,
    dataset: Dataset,
    labels: Sequence[str],
    cohort: Cohort | None = None,
) -> int | None:
    """Estimate the source bytes for the given periods of a dataset, or return None if unknown.

    Uses the block catalog if available. Otherwise falls back to the size of the source files containing those periods,
    pruning row groups that cannot contain a municipality in `cohort`.
    """
    if not labels:
        return 0
    if sources.has(BLOCKS_TABLE):
        return (
            estimate_bytes_by_dataset(
                _build_periods_df(sources, dataset, labels), sources.blocks
            )
            .first()
            .bytes_estimados
        )
    if (files := _list_source_files(sources, dataset, labels, cohort)) is None:
        return None
    return (
        files.drop("periodo").distinct().agg(sum_if_all_known("file_size")).first()[0]
    )


def estimate_period_sizes(
    sources: Sources,
    dataset: Dataset,
    labels: Sequence[str],
    cohort: Cohort | None = None,
) -> dict[str, str]:
    """Estimate each period's individual read size like `estimate_bytes`, formatted in GB as in the plan reports."""
    if not labels:
        return {}
    periods = _build_periods_df(sources, dataset, labels)
    if sources.has(BLOCKS_TABLE):
        return dict(
            estimate_bytes_by_period(periods, sources.blocks)
            .select("periodo", "gb_estimados")
            .collect()
        )
    if (files := _list_source_files(sources, dataset, labels, cohort)) is None:
        return dict.fromkeys(labels, UNKNOWN_SIZE_LABEL)
    bytes_by_period = dict(files.groupBy("periodo").agg(F.sum("file_size")).collect())
    sizes = [
        bytes_by_period.get(label, 0) + bytes_by_period.get(None, 0) for label in labels
    ]
    sized_periods = create_local_df(
        sources.spark, "periodo string, bytes long", periodo=labels, bytes=sizes
    )
    return dict(sized_periods.select("periodo", format_size(col("bytes"))).collect())
