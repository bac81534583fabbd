"""Write web pages to WACZ packages (ZIP-packaged WARC archives) and read them by byte range without extraction.

A package holds WARC files under `archive/`, stored without ZIP compression and with each record gzipped individually.
The indexes under `indexes/` give the offset and length of every record. The reader has two stages: the first parses
each package's directory and index into byte ranges, and the second reads those ranges, so that a large package is
split across many tasks.
"""

import datetime
import hashlib
import itertools
import json
import re
import uuid
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recorte.errors import StoreError
from recorte.llm import warc, zip_directory
from recorte.llm.batches import SLICE_BYTES, slice_batches
from recorte.operators.skew import join_lookup
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import (
    exists,
    qualify_path,
    resolve_filesystem,
    whole_file,
)
from recorte.workspace import spread

PACKAGE_SCHEMA = pa.schema({"file": pa.string(), "records": pa.int64()})
RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "method": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Limits the size of a package's index, which is sorted in memory.
RECORDS_PER_PACKAGE = 100_000
GZIP_WBITS = 31


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    package_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to packages in the new `folder`.

    Payloads are deduplicated across packages: the page with the largest `page_id` is written as a response, and its
    duplicates as revisits. Rows tied for that id are all responses, and null ids sort lowest. A null `html` becomes an
    empty payload, a null `url` becomes a URN, non-UTF-8 bytes in a URL are percent-encoded, and other columns are
    dropped. A very large page is still a single record, held fully in task memory. The Parquet table `manifest` lists
    the packages (none for empty input) and excludes orphaned files from failed tasks.
    """
    root = qualify_path(pages.sparkSession, folder)
    if exists(f"{root}/manifest"):
        raise StoreError(f"{folder} already holds packages.")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicate_digests = (
        pages.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    resolved = join_lookup(pages, duplicate_digests, ["digest"], "left")
    resolved = resolved.withColumn("original", when(is_revisit, col("original")))
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            name = uuid.uuid4().hex
            destination = resolve_filesystem(f"{root}/packages/{name}.wacz")
            with whole_file(*destination) as stream, zipfile.ZipFile(
                stream, "w"
            ) as package:
                num_records = _fill_package(
                    package,
                    name,
                    itertools.chain([first_page], page_iter),
                    date,
                    package_bytes,
                )
            yield pa.record_batch(
                [[f"packages/{name}.wacz"], [num_records]], PACKAGE_SCHEMA
            )

    write_parquet(
        resolved.mapInArrow(write_partition, from_arrow_schema(PACKAGE_SCHEMA)),
        f"{root}/manifest",
    )


def _surt_key(uri: str) -> str:
    """Return the SURT sort key used by web archive indexes, with the host reversed: `org,example)/path`."""
    parts = re.fullmatch(r"https?://(?:www\.)?([^/?#]*)/?([^#]*).*", uri.lower())
    return f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}" if parts else uri


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for `datapackage.json`."""
    digest = hashlib.sha256()
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(path).file_size
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _fill_package(
    package: zipfile.ZipFile,
    name: str,
    pages: Iterator[dict],
    date: str,
    package_bytes: int,
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    archive_name = f"{name}.warc.gz"
    timestamp = re.sub(r"\D", "", date)
    index_lines = []
    page_lines = []

    def generate_records() -> Iterator[bytes]:
        yield (
            info_record := zlib.compress(
                warc.build_info_record(archive_name, date), wbits=GZIP_WBITS
            )
        )
        offset = len(info_record)
        for page in pages:
            yield (
                record := zlib.compress(
                    warc.build_page_record(page, date), wbits=GZIP_WBITS
                )
            )
            uri = warc.format_target_uri(page["url"], page["page_id"])
            entry = {
                "url": uri,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
                "digest": f"sha1:{warc.base32(page['digest'])}",
                "filename": archive_name,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(uri)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_lines.append(f"{json.dumps({'url': uri, 'ts': date})}\n".encode())
            offset += len(record)
            if offset >= package_bytes or len(index_lines) >= RECORDS_PER_PACKAGE:
                return

    resources = [
        _add_member(package, f"archive/{archive_name}", generate_records()),
        _add_member(package, "indexes/index.cdxj", [b"".join(sorted(index_lines))]),
        _add_member(
            package,
            "pages/pages.jsonl",
            [b'{"format": "json-pages-1.0", "id": "pages"}\n', *page_lines],
        ),
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def list_written_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and number of `records` of each package that `write_packages` wrote to `folder`."""
    root = qualify_path(spark, folder)
    return spark.read.parquet(f"{root}/manifest").select(
        concat(lit(f"{root}/"), "file").alias("path"), "records"
    )


def read_packages(
    packages: DataFrame,
    url_prefix: str = "",
    payloads: bool = True,
    range_bytes: int = 8 << 20,
) -> DataFrame:
    """Read captures from the packages at the fully qualified URIs in `path`, using `warc.RECORD_SCHEMA`.

    A capture is a response, revisit or resource record whose URL starts with `url_prefix`. With a prefix, only the byte
    ranges of matching index entries are fetched. Otherwise the index only provides split points for ranges of about
    `range_bytes`, so records missing from it are read too. An archive that has no index, or is deflated within its
    package, is read as a single range. Payloads are validated against their digests even when `payloads` is false.
    A corrupt package fails the job with its path in the error, to avoid silent data loss. Null paths are skipped.
    """
    schema = (
        warc.RECORD_SCHEMA
        if payloads
        else warc.RECORD_SCHEMA.remove(warc.RECORD_SCHEMA.get_field_index("payload"))
    )
    paths = spread(packages.select("path").dropna(), "path")
    ranges = paths.mapInArrow(
        partial(_plan_ranges, prefix=url_prefix, size=range_bytes),
        from_arrow_schema(RANGE_SCHEMA),
    )
    read_partition = partial(_read_ranges, prefix=url_prefix, schema=schema)
    return spread(ranges, "path", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a non-revisit record with the same digest, if `records` contains one."""
    is_revisit = col("record_type") == "revisit"
    originals = (
        records.where(~is_revisit)
        .join(
            records.where(is_revisit).select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
        .groupBy("payload_digest")
        .agg(first("payload").alias("payload"))
    )
    resolved_revisits = join_lookup(
        records.where(is_revisit).drop("payload"), originals, ["payload_digest"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved_revisits)


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = resolve_filesystem(path)
    try:
        with filesystem.open_input_file(fs_path) as file:
            yield file
    except (StoreError, OSError, ValueError, zlib.error) as error:
        raise StoreError(f"{path} cannot be read. {error}") from error


def _read_record_index(
    file: pa.NativeFile, members: list[zip_directory.ZipMember], prefix: str
) -> dict[str, set[tuple[int, int]]]:
    """Map each indexed archive's name to the (offset, length) of its records whose URL starts with `prefix`."""
    records_by_archive = defaultdict(set)
    for member in members:
        if re.search(r"\.cdxj?(\.gz)?$", member.name):
            data_offset = zip_directory.get_data_offset(file, member)
            gzipped = member.name.endswith(".gz")
            for line in zip_directory.open_range(
                file, data_offset, member.stored_size, member.method, gzipped
            ):
                if not line.startswith(b"!") and b" {" in line:
                    entry = json.loads(line[line.index(b" {") :])
                    matching_records = records_by_archive[
                        entry["filename"].rpartition("/")[2]
                    ]
                    if entry.get("url", prefix).startswith(prefix):
                        matching_records.add(
                            (int(entry["offset"]), int(entry["length"]))
                        )
    return dict(records_by_archive)


def _compute_byte_ranges(
    records: set[tuple[int, int]], archive_size: int, is_filtered: bool, size: int
) -> list[list[int]]:
    """Return [offset, length] ranges of about `size` bytes covering `records`, or the whole archive if unfiltered."""
    if not is_filtered:
        boundaries = sorted({0, archive_size, *(offset for offset, _ in records)})
        records = {
            (start, stop - start) for start, stop in itertools.pairwise(boundaries)
        }
    ranges = []
    for offset, length in sorted(records):
        if offset + length > archive_size:
            raise StoreError("The index points beyond its archive.")
        if ranges and sum(ranges[-1]) == offset and ranges[-1][1] < size:
            ranges[-1][1] += length
        else:
            ranges.append([offset, length])
    return ranges


def _plan_ranges(
    batches: Iterator[pa.RecordBatch], prefix: str, size: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        ranges = []
        with _opened(path) as file:
            members = list(zip_directory.members(file))
            record_index = _read_record_index(file, members, prefix)
            for member in (
                member
                for member in members
                if member.name.endswith((".warc", ".warc.gz"))
            ):
                records = record_index.get(member.name.rpartition("/")[2])
                if records is None or member.method != zip_directory.STORED:
                    member_ranges = [(0, member.stored_size)]
                else:
                    member_ranges = _compute_byte_ranges(
                        records, member.size, bool(prefix), size
                    )
                data_offset = zip_directory.get_data_offset(file, member)
                location = {
                    "path": path,
                    "member": member.name,
                    "method": member.method,
                }
                ranges += [
                    {**location, "offset": data_offset + offset, "length": length}
                    for offset, length in member_ranges
                ]
        yield pa.RecordBatch.from_pylist(ranges, RANGE_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], prefix: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        buffer, buffered_bytes = [], 0
        with _opened(byte_range["path"]) as file:
            gzipped = byte_range["member"].endswith(".gz")
            stream = zip_directory.open_range(
                file,
                byte_range["offset"],
                byte_range["length"],
                byte_range["method"],
                gzipped,
            )
            for record in warc.read_records(stream):
                is_capture = record["record_type"] in (
                    "response",
                    "revisit",
                    "resource",
                )
                if is_capture and (record["url"] or "").startswith(prefix):
                    buffer.append(record)
                    buffered_bytes += sum(
                        len(value)
                        for value in record.values()
                        if isinstance(value, str | bytes)
                    )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)
