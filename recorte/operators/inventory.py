"""Classify, validate and index a store's files. One DataFrame may list the files of many stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from recorte.datasets import DATASETS, map_by_dataset
from recorte.functions.names import (
    ANY_BATCH,
    parse_batch_number,
    is_valid_cell_name,
    period_fields,
    parse_period_label,
)
from recorte.functions.parquet import footer_counts
from recorte.functions.text import sort_and_pipe_join
from recorte.operators.ranking import with_position

# File validation errors and store validation statuses.
MISNAMED = "misnamed"
UNREADABLE = "unreadable"
EMPTY = "empty"
BATCH_RANGE = "batch_range"
OK = "ok"
BAD_SETTINGS = "bad_settings"
UNREADABLE_FILE = "unreadable_file"
EMPTY_FILE = "empty_file"

# Report names, and the index columns in output order.
INDEX_REPORT = "indice_particoes"
MISNAMED_REPORT = "indice_particoes_fora_padrao"
INDEX_COLUMNS = [
    "base",
    "tipo",
    "arquivo",
    "nome_arquivo",
    "tamanho_bytes",
    "linhas",
    "row_groups",
    "colunas",
    "sha256",
    "lote",
    "ano",
    "mes",
    "snapshot",
]


def _filter_in_dataset_folders(files_df: DataFrame) -> DataFrame:
    path = col("arquivo")
    dataset_type = coalesce(
        *(
            when(path.startswith(f"{dataset.folder}/"), dataset.tipo)
            for dataset in DATASETS
        )
    )
    classified_df = files_df.withColumns(
        {"tipo": dataset_type, "nome_arquivo": substring_index(path, "/", -1)}
    )
    return classified_df.filter(col("tipo").isNotNull())


def select_dataset_files(files_df: DataFrame) -> DataFrame:
    """Select the `.parquet` files at any depth in a dataset's folder, adding `tipo` and `nome_arquivo`."""
    return _filter_in_dataset_folders(files_df).filter(
        col("arquivo").endswith(".parquet")
    )


def select_candidate_files(files_df: DataFrame) -> DataFrame:
    """Select the `.parquet` files directly in a dataset's folder, each of which should hold one complete cell.

    `particao`, `lote` and `periodo` identify the cell. They are not validated, and are null for a misnamed file. In a
    listing read from disk, the `cell` column marks the files to select, including the part files of large cells.
    """
    if "cell" in files_df.columns:
        return (
            select_dataset_files(files_df.filter(col("cell").isNotNull()))
            .select("*", "cell.*")
            .drop("cell")
        )
    file_name = col("nome_arquivo")
    is_direct_child = col("arquivo") == concat(
        map_by_dataset(lambda dataset: f"{dataset.folder}/"), file_name
    )
    return _with_cell_columns(
        select_dataset_files(files_df).filter(is_direct_child),
        when(is_valid_cell_name(file_name), file_name),
    )


def _with_cell_columns(files_df: DataFrame, cell_name: Column) -> DataFrame:
    named_df = files_df.withColumn("particao", cell_name)
    return named_df.withColumns(
        {
            "lote": parse_batch_number(col("particao")),
            "periodo": parse_period_label(col("particao")),
        }
    )


def select_cell_files(files_df: DataFrame) -> DataFrame:
    """Select the files at or under a `.parquet` entry of a dataset's folder, parsing the cell from the entry's name.

    Unlike `select_candidate_files`, this accepts any cell size and batch number: a cell may be a single file or a
    folder of part files.
    """
    entry_name = substring_index(
        substr("arquivo", map_by_dataset(lambda dataset: len(dataset.folder) + 2)),
        "/",
        1,
    )
    cell_files_df = _filter_in_dataset_folders(files_df).filter(
        entry_name.endswith(".parquet")
    )
    return _with_cell_columns(
        cell_files_df, when(is_valid_cell_name(entry_name, ANY_BATCH), entry_name)
    )


def filter_valid_file_names(files_df: DataFrame) -> DataFrame:
    """Return the candidate files that have a valid cell name."""
    return select_candidate_files(files_df).filter(col("particao").isNotNull())


def has_inline_content(files_df: DataFrame) -> bool:
    """Check whether a listing holds file bytes in `conteudo`. One read from disk has metadata and a `uri` instead."""
    return "conteudo" in files_df.columns


def file_size(files_df: DataFrame) -> Column:
    """Return each file's size in bytes, from either its inline content or its metadata."""
    return (
        length("conteudo").cast("long")
        if has_inline_content(files_df)
        else col("tamanho_bytes")
    )


def file_checksum(files_df: DataFrame) -> Column:
    """Return each file's SHA-256 in lower-case hex, from either its inline content or its metadata."""
    return sha2("conteudo", 256) if has_inline_content(files_df) else col("sha256")


def file_content(files_df: DataFrame) -> Column:
    """Return each file's inline bytes if available, otherwise the URI that a task can read them from."""
    return col("conteudo" if has_inline_content(files_df) else "uri")


def inspect_contents(files_df: DataFrame) -> DataFrame:
    """Replace the bytes in `conteudo` with `tamanho_bytes`, `sha256`, `linhas`, `row_groups` and `colunas`.

    The last three are null for an unreadable file. Misnamed files are not opened. This runs in the scan stage, so
    downstream joins and aggregations never shuffle the bytes.
    """
    if not has_inline_content(files_df):
        return files_df
    content = when(col("particao").isNotNull(), col("conteudo"))
    metadata_cols = {
        "tamanho_bytes": length("conteudo").cast("long"),
        "sha256": sha2(content, 256),
    }
    inspected_df = files_df.withColumns(
        {**metadata_cols, "counts": footer_counts(content)}
    )
    return inspected_df.select("*", "counts.*").drop("conteudo", "counts")


def file_validation_error(num_batches: Column | None = None) -> Column:
    """Return an inspected file's first validation error, or null. Its batch is checked only if `num_batches` is set."""
    error = (
        when(col("particao").isNull(), MISNAMED)
        .when(col("linhas").isNull(), UNREADABLE)
        .when(col("linhas") <= 0, EMPTY)
    )
    if num_batches is None:
        return error
    return error.when(
        num_batches.isNotNull() & ~col("lote").between(1, num_batches), BATCH_RANGE
    )


def validate_stores(stores_df: DataFrame, inspected_df: DataFrame) -> DataFrame:
    """Return each store's `verdict`, `detail` and `reports_written` (whether its files can be indexed).

    `stores_df` has `id_acervo` and `lotes`, which is null for invalid settings. The verdict is the first that applies:
    invalid settings; the first unreadable or empty file, with its path; out-of-range batches, with their numbers;
    misnamed files, with their count; ok, with the file count.
    """
    error = file_validation_error()
    sortable_error = struct(
        map_by_dataset(DATASETS.index), "arquivo", error.alias("fault")
    )
    summary_df = inspected_df.groupBy("id_acervo").agg(
        F.min(when(error.isin(UNREADABLE, EMPTY), sortable_error)).alias("broken"),
        collect_set("lote").alias("batches"),
        count_if(error == MISNAMED).alias("misnamed"),
        count("particao").alias("named"),
    )
    out_of_range_batches = F.filter(
        "batches", lambda batch: ~batch.between(1, col("lotes"))
    )

    def build_result(status: str, detail: Column) -> Column:
        return struct(
            lit(status).alias("verdict"), detail.cast("string").alias("detail")
        )

    result = (
        when(col("lotes").isNull(), build_result(BAD_SETTINGS, lit(None)))
        .when(
            col("broken.fault") == UNREADABLE,
            build_result(UNREADABLE_FILE, col("broken.arquivo")),
        )
        .when(
            col("broken.fault") == EMPTY,
            build_result(EMPTY_FILE, col("broken.arquivo")),
        )
        .when(
            size(out_of_range_batches) > 0,
            build_result(BATCH_RANGE, sort_and_pipe_join(out_of_range_batches)),
        )
        .when(col("misnamed") > 0, build_result(MISNAMED, col("misnamed")))
        .otherwise(build_result(OK, coalesce("named", lit(0))))
    )
    validated_df = (
        stores_df.select("id_acervo", "lotes")
        .join(summary_df, "id_acervo", "left")
        .withColumn("result", result)
    )
    is_indexable = col("result.verdict").isin(BATCH_RANGE, MISNAMED, OK)
    return validated_df.select(
        "id_acervo", "result.*", is_indexable.alias("reports_written")
    )


def with_index_position(files_df: DataFrame) -> DataFrame:
    """Add `position`, the row number of each validly named file within its store, ordered by dataset and then name."""
    # Bucket by the name prefix before the period label, which splits a store of any size into one range per batch.
    batch_bucket = struct(
        map_by_dataset(DATASETS.index),
        regexp_extract("particao", r"\A.*_lote[0-9]+_", 0),
    )
    return with_position(files_df, ["id_acervo"], ["particao", "arquivo"], batch_bucket)


def build_file_index(inspected_df: DataFrame) -> DataFrame:
    """Build the index of validly named files, with `position` giving their order within each store."""
    numbered_df = with_index_position(inspected_df.filter(col("particao").isNotNull()))
    index_df = numbered_df.withColumns(
        {"base": map_by_dataset(lambda dataset: dataset.base), **period_fields()}
    )
    return index_df.select("id_acervo", "position", *INDEX_COLUMNS)


def list_misnamed_files(files_df: DataFrame) -> DataFrame:
    """Return the store ID and path of each misnamed file."""
    return files_df.filter(col("particao").isNull()).select(
        "id_acervo", col("arquivo").alias("arquivo_fora_padrao")
    )
