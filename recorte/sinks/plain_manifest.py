"""A store's write manifest as a single CSV file, for manual inspection, spreadsheets and export consumers."""

import itertools
import json
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recorte.datasets import CONTROL_FOLDER
from recorte.functions.instants import format_utc_iso
from recorte.sinks.reports import write_headerless_csv, written_bytes
from recorte.sources.filesystem import (
    exists,
    publish_text,
    read_text,
    resolve_filesystem,
    whole_file,
)

MANIFEST_FILE = f"{CONTROL_FOLDER}/manifesto_execucoes.csv"
# Manifest columns. In older manifests only registry rows include the last one, regardless of the header.
MANIFEST_FIELDS = (
    "timestamp_utc",
    "base",
    "tipo",
    "lote",
    "periodo",
    "arquivo",
    "linhas",
    "sha256",
    "municipios_faltantes",
    "municipios_faltantes_snapshot",
)
APPENDING_FILE_SYSTEMS = {"local", "hdfs"}


def append_entries(root: str, entries: DataFrame, staging_uri: str) -> None:
    """Append one line per entry to the manifest of the store at the URI `root`. Empty cells have no path or checksum.

    Spark stages the lines under `staging_uri`, and a checkpoint records their starting offset in the manifest. The
    staged bytes are then appended, at a cost independent of the manifest size. Retrying after a crash with the same
    `staging_uri` is idempotent: only the missing bytes are written, so no line is lost, truncated or duplicated.
    """
    system, path = resolve_filesystem(f"{root}/{MANIFEST_FILE}")
    size = system.get_file_info(path).size or 0
    checkpoint_uri = f"{staging_uri}/place.json"
    if not exists(checkpoint_uri):
        sorted_df = entries.select(*MANIFEST_FIELDS).sortWithinPartitions(
            *MANIFEST_FIELDS
        )
        attempt_id = uuid.uuid4().hex
        write_headerless_csv(
            sorted_df.withColumn("timestamp_utc", format_utc_iso(col("timestamp_utc"))),
            f"{staging_uri}/{attempt_id}",
        )
        publish_text(
            checkpoint_uri,
            json.dumps(
                {
                    "lines": attempt_id,
                    "offset": size,
                    "opening": _get_append_prefix(system, path, size),
                }
            ),
        )

    checkpoint = json.loads(read_text(checkpoint_uri))
    bytes_to_skip = max(size - checkpoint["offset"], 0)
    with _open_append_stream(system, path, size) as stream:
        for chunk in itertools.chain(
            [checkpoint["opening"].encode()],
            written_bytes(f"{staging_uri}/{checkpoint['lines']}"),
        ):
            stream.write(chunk[bytes_to_skip:])
            bytes_to_skip = max(bytes_to_skip - len(chunk), 0)


def _get_append_prefix(system: fs.FileSystem, path: str, size: int) -> str:
    """Return the header for a new manifest, a newline if another writer left a partial line, or an empty string."""
    if not size:
        return ",".join(MANIFEST_FIELDS) + "\n"
    with system.open_input_file(path) as manifest:
        return "" if manifest.read_at(1, size - 1) == b"\n" else "\n"


@contextmanager
def _open_append_stream(
    system: fs.FileSystem, path: str, size: int
) -> Iterator[pa.NativeFile]:
    """Open a file of `size` bytes for appending. Object stores do not support appends, so the file is rewritten there."""
    if size and system.type_name in APPENDING_FILE_SYSTEMS:
        with system.open_append_stream(path) as stream:
            yield stream
        return
    with whole_file(system, path) as stream:
        if size:
            with system.open_input_stream(path) as existing_file:
                shutil.copyfileobj(existing_file, stream)
        yield stream
