"""Build a fleet's files, manifest and settings tables from stores on disk, one store per subfolder of a root folder."""

import csv
import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    from_json,
    lit,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from recorte.functions.parquet import make_arrow_udf
from recorte.operators.ranking import with_running_total
from recorte.operators.skew import join_materialized
from recorte.settings import DEFAULT_LIST_FILE, SETTINGS_FILE
from recorte.sinks.plain_manifest import MANIFEST_FILE
from recorte.sinks.store import (
    MANIFEST_FOLDER,
    RUN_COLUMN,
    get_active_files,
    is_data_file,
)
from recorte.sources.files import (
    READ_BYTES,
    inspect_files,
    list_files,
    read_lines,
    get_modification_time,
)
from recorte.sources.filesystem import qualify_path, read_text
from recorte.stores.records import iter_record_batches
from recorte.workspace import materialize

FILE_KEY = ["id_acervo", "arquivo"]
# Settings file keys used by the fleet jobs, mapped to their Spark types.
SETTING_TYPES = {
    "lote_tamanho": "int",
    "ano_inicial": "int",
    "ano_final": "int",
    "competencia_inicial": "string",
    "competencia_final": "string",
    "snapshot_inicial": "string",
    "snapshot_final": "string",
    "sobrescrever": "boolean",
    "validacao_municipios": "string",
}


def gather_files(spark: SparkSession, root: str) -> DataFrame:
    """Build the fleet's files table, with each store's folder name in `pasta`. The other two tables derive from it.

    `id_acervo` is the folder name if it is a plain integer, otherwise a hash of the name. File contents are not stored
    inline, so files can be any size. Each row holds the file's size, checksum and footer statistics, plus a `uri` for
    jobs that need to read its records. `cell` is set only for active files, as defined by `get_active_files`: if a
    store has a run manifest, that manifest determines which files are active.
    """
    root = qualify_path(spark, root)
    relative_path = col("arquivo")
    inspected = inspect_files(
        list_files(spark, root, [""], fan_out=4).filter(relative_path.contains("/")),
        root,
    )
    store_name, path_in_store = (
        split(relative_path, "/", 2)[index] for index in (0, 1)
    )
    numeric_id = store_name.try_cast("long")
    files = materialize(
        inspected.select(
            when(numeric_id.cast("string") == store_name, numeric_id)
            .otherwise(xxhash64(store_name))
            .alias("id_acervo"),
            path_in_store.alias("arquivo"),
            get_modification_time(root, relative_path).alias("modificado_em"),
            store_name.alias("pasta"),
            concat(lit(f"{root}/"), relative_path).alias("uri"),
            *inspected.drop("arquivo").columns,
        )
    )
    active_files = get_active_files(
        files.select(*FILE_KEY), _read_manifest_entries(files), "id_acervo"
    )
    cells = active_files.select(
        *FILE_KEY, struct("particao", "lote", "periodo").alias("cell")
    )
    return materialize(files.join(cells, FILE_KEY, "left"))


def _read_manifest_entries(files: DataFrame) -> DataFrame:
    """Read the committed entries of every store that has a run manifest."""
    subpath = substr("arquivo", lit(len(MANIFEST_FOLDER) + 2))
    manifest_files = files.filter(col("arquivo").startswith(f"{MANIFEST_FOLDER}/"))
    latest_commits = (
        manifest_files.filter(subpath.rlike(r"\A_commits/[0-9]+\.json\z"))
        .groupBy("id_acervo")
        .agg(F.max("uri").alias("uri"))
    )
    read_folders_udf = make_arrow_udf(
        lambda uri: json.loads(read_text(uri.as_py()))["folders"], pa.list_(pa.string())
    )
    committed_folders = latest_commits.select(
        "id_acervo", explode(read_folders_udf("uri")).alias("folder")
    )
    part_files = manifest_files.filter(is_data_file(subpath)).withColumn(
        "folder", substring_index(subpath, "/", 2)
    )

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for store_id, folder, uri in zip(
                batch["id_acervo"], batch["folder"], batch["uri"], strict=True
            ):
                for entries in iter_record_batches(
                    uri, [RUN_COLUMN, "evento", "particao", "periodo", "lote"]
                ):
                    tipo = pa.repeat(folder.as_py().rpartition("=")[2], len(entries))
                    yield entries.append_column("tipo", tipo).append_column(
                        "id_acervo", pa.repeat(store_id, len(entries))
                    )

    schema = f"{RUN_COLUMN} string, evento string, particao string, periodo string, lote int, tipo string, id_acervo long"
    return materialize(
        part_files.join(
            committed_folders, ["id_acervo", "folder"], "left_semi"
        ).mapInArrow(read_entries, schema)
    )


def manifest_lines(files: DataFrame) -> DataFrame:
    """Build the `manifesto` table: the lines of each store's CSV manifest, numbered from 1."""
    manifest_files = files.filter(col("arquivo") == MANIFEST_FILE)
    lines = materialize(
        join_materialized(
            read_lines(manifest_files),
            manifest_files.select("uri", "id_acervo"),
            ["uri"],
        )
    )
    numbered = with_running_total(
        lines, ["id_acervo"], ["byte"], floor(col("byte") / READ_BYTES), lit(1)
    )
    return numbered.select("id_acervo", col("running_total").alias("linha"), "texto")


def _read_text_from_uri(uri: pa.Scalar) -> str:
    return read_text(uri.as_py(), errors="replace")


def _read_municipality_codes(uri: pa.Scalar) -> list[str | None] | None:
    if not uri.is_valid:
        return None
    return [
        row.get("id_municipio")
        for row in csv.DictReader(io.StringIO(_read_text_from_uri(uri), newline=""))
    ]


def read_store_settings(files: DataFrame) -> DataFrame:
    """Build the `acervos` table: each store's raw municipality list and settings, null where missing or unreadable."""
    schema = ", ".join(
        f"{key} string" for key in ("arquivo_municipios", *SETTING_TYPES)
    )
    raw_settings = files.filter(col("arquivo") == SETTINGS_FILE)
    raw_settings = raw_settings.select(
        "id_acervo",
        from_json(
            make_arrow_udf(_read_text_from_uri, pa.string())("uri"), schema
        ).alias("given"),
    )
    stores = (
        files.select("id_acervo").distinct().join(raw_settings, "id_acervo", "left")
    )
    codes = make_arrow_udf(_read_municipality_codes, pa.list_(pa.string()))(
        "uri"
    ).alias("lista_municipios")
    return (
        stores.withColumn(
            "arquivo", coalesce("given.arquivo_municipios", lit(DEFAULT_LIST_FILE))
        )
        .join(files.select(*FILE_KEY, "uri"), FILE_KEY, "left")
        .withColumns(
            {
                key: col("given")[key].try_cast(data_type)
                for key, data_type in SETTING_TYPES.items()
            }
        )
        .select("id_acervo", codes, *SETTING_TYPES)
    )
