"""Read and write CSV reports intended for manual inspection and spreadsheets."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recorte.sources.filesystem import (
    list_child_names,
    is_folder,
    qualify_path,
    resolve_filesystem,
    whole_file,
)
from recorte.workspace import run_concurrently, new_scratch_path

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COPY_BUFFER_BYTES = 1 << 20


def write_report(report: DataFrame, folder: str, name: str) -> None:
    """Overwrite `<folder>/<name>.csv` with a folder of CSV part files, each with a header."""
    report.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def write_reports(folder: str, reports: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple reports, keyed by name, concurrently."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(write_report, report, folder, name)
            for name, report in reports.items()
        ],
    )


def write_plain_report(report: DataFrame, folder: str, name: str) -> None:
    """Atomically overwrite `<folder>/<name>.csv` with a single CSV file, preserving row order.

    Executors format the rows, and the driver only concatenates the bytes. Falls back to `write_report` if the report
    already exists as a folder.
    """
    spark = report.sparkSession
    uri = qualify_path(spark, f"{folder}/{name}.csv")
    if is_folder(uri):
        write_report(report, folder, name)
        return
    write_headerless_csv(
        report, staging_uri := qualify_path(spark, new_scratch_path(spark, "lines"))
    )
    with whole_file(*resolve_filesystem(uri)) as stream:
        stream.write(f"{','.join(report.columns)}\n".encode())
        stream.writelines(written_bytes(staging_uri))


def write_headerless_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as headerless CSV part files that can be concatenated."""
    df.write.options(
        **CSV_OPTIONS | {"header": False, "emptyValue": "", "compression": "none"}
    ).csv(folder)


def written_bytes(folder: str) -> Iterator[bytes]:
    """Yield the bytes that `write_headerless_csv` wrote to the URI `folder`, in order and in chunks of bounded size."""
    filesystem, path = resolve_filesystem(folder)
    for name in list_child_names(folder):
        if name.startswith("part-"):
            with filesystem.open_input_stream(f"{path}/{name}") as part_file:
                yield from iter(partial(part_file.read, COPY_BUFFER_BYTES), b"")


def write_single_csv(uri: str, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Atomically write a small control table as a single CSV file."""
    with whole_file(*resolve_filesystem(uri)) as stream, io.TextIOWrapper(
        stream, encoding="utf-8", newline=""
    ) as text_stream:
        writer = csv.writer(text_stream, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report with all columns as strings."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{folder}/{name}.csv")
