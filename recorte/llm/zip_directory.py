"""Parse the central directory at the end of a ZIP file, so that members can be read without extraction."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from recorte.errors import StoreError

# The signature and struct format of each structure in the ZIP specification. Unused fields are skipped.
EOCD_RECORD = b"PK\x05\x06", "<4s6xHIIH"
ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
ZIP64_EOCD_RECORD = b"PK\x06\x06", "<4s28xQQQ"
CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"

ZIP64_EXTRA, SEE_ZIP64 = 1, 0xFFFFFFFF
STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11
MAX_COMMENT_BYTES = 0xFFFF
READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A file in a ZIP archive."""

    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int


def _read_struct(stream: BinaryIO, structure: tuple[bytes, str]) -> tuple:
    signature, layout = structure
    data = stream.read(struct.calcsize(layout))
    if len(data) < struct.calcsize(layout) or not data.startswith(signature):
        raise StoreError("The ZIP directory is damaged.")
    return struct.unpack(layout, data)[1:]


def _read_struct_at(
    file: pa.NativeFile, offset: int, structure: tuple[bytes, str]
) -> tuple:
    return _read_struct(
        file.get_stream(offset, struct.calcsize(structure[1])), structure
    )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    eocd_size = struct.calcsize(EOCD_RECORD[1])
    locator_size = struct.calcsize(ZIP64_LOCATOR[1])
    tail_length = min(file.size(), locator_size + eocd_size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_length, file.size() - tail_length)
    pos = max(len(tail) - eocd_size + 1, 0)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    while (pos := tail.rfind(EOCD_RECORD[0], 0, pos + 3)) >= 0:
        _, num_entries, size, offset, comment_length = struct.unpack_from(
            EOCD_RECORD[1], tail, pos
        )
        if pos + eocd_size + comment_length != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            ZIP64_LOCATOR[0], pos - locator_size
        ):
            _, zip64_eocd_offset = struct.unpack_from(
                ZIP64_LOCATOR[1], tail, pos - locator_size
            )
            return _read_struct_at(file, zip64_eocd_offset, ZIP64_EOCD_RECORD)
        return num_entries, size, offset
    raise StoreError("There is no ZIP directory; the file may be cut off.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace overflow sentinels in `values`, in order, with the 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    num_entries, size, offset = _locate_directory(file)
    directory = io.BufferedReader(file.get_stream(offset, size), READ_BYTES)
    for _ in range(num_entries):
        flags, method, stored_size, size, *lengths, header_offset = _read_struct(
            directory, CENTRAL_HEADER
        )
        name, extra, _ = map(directory.read, lengths)
        name = name.decode("utf-8" if flags & UTF8_FLAG else "cp437")
        if flags & ENCRYPTED_FLAG:
            raise StoreError(f"{name} is encrypted.")
        yield ZipMember(
            name,
            method,
            *_resolve_zip64_values([size, stored_size, header_offset], extra),
        )


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data.

    This requires reading the local header, whose extra fields may differ from those in the central directory.
    """
    lengths = _read_struct_at(file, member.header_offset, LOCAL_HEADER)
    return member.header_offset + struct.calcsize(LOCAL_HEADER[1]) + sum(lengths)


class _InflatingReader(io.RawIOBase):
    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(READ_BYTES)
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise StoreError("A deflated member is cut off.")
        return 0


def open_range(
    file: pa.NativeFile, offset: int, length: int, method: int, gzipped: bool
) -> BinaryIO:
    """Open a byte range as a decompressed stream. A deflated member can only be read from its start."""
    if method not in (STORED, DEFLATED):
        raise StoreError(f"ZIP method {method} is not supported.")
    stream = file.get_stream(offset, length)
    if method == DEFLATED:
        stream = _InflatingReader(stream)
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if gzipped else stream, READ_BYTES
    )
