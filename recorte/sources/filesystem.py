"""File system helpers for Spark paths. File I/O goes through Arrow so that it also works on executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI as Spark would, using the cluster's default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def has_entry(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether `folder` has a file or subfolder `name`. Uses the Hadoop API, so Arrow access is not required."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(folder), name)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a fully qualified URI and the path within it."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@=')}"
    )


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    system, path = resolve_filesystem(uri)
    return system.get_file_info(path).type != fs.FileType.NotFound


def is_folder(uri: str) -> bool:
    """Return whether `uri` is an existing folder."""
    system, path = resolve_filesystem(uri)
    return system.get_file_info(path).type == fs.FileType.Directory


def list_child_names(uri: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    system, path = resolve_filesystem(uri)
    return sorted(
        info.base_name
        for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    )


def read_text(uri: str, errors: str = "strict") -> str:
    """Read a small UTF-8 file, stripping the byte order mark if present."""
    system, path = resolve_filesystem(uri)
    with system.open_input_stream(path) as stream:
        return stream.read().decode("utf-8-sig", errors)


@contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a stream for an atomic write: data goes to a temporary file that is renamed to `path` on success."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(temp_path) as stream:
        yield stream
    system.move(temp_path, path)


def publish_text(uri: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
    if exists(uri):
        raise FileExistsError(uri)
    with whole_file(*resolve_filesystem(uri)) as stream:
        stream.write(text.encode())
