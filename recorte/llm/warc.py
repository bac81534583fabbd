"""WARC 1.1 records: serialize captured pages as response or revisit records, and parse records from a stream."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

from recorte.errors import StoreError

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def format_target_uri(url: str | bytes | None, page_id: int | None) -> str:
    """Percent-encode spaces, control characters, angle brackets and invalid UTF-8. Fall back to a URN without a URL."""
    if not url:
        return f"urn:page:{'unknown' if page_id is None else page_id}"
    text = url.decode(errors="surrogateescape") if isinstance(url, bytes) else url
    return re.sub(
        r"[\x00-\x20\x7f<>\udc80-\udcff]",
        lambda match: f"%{ord(match[0]) & 0xFF:02X}",
        text,
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: recorte\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record from `page_id`, `url`, `payload` and SHA-1 `digest`, or a revisit if `original` is set."""
    uri = format_target_uri(page["url"], page["page_id"])
    digest = base32(page["digest"])
    size = len(page["payload"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if (original := page["original"]) is None:
        return _serialize_record(headers, http_headers.encode() + page["payload"])
    original_uri = format_target_uri(original["url"], original["page_id"])
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original_uri, digest, date
        ),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers, http_headers.encode())


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the first empty line, keyed by lowercase name. An indented line continues the previous one."""
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _number(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest_match = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    if headers.get("warc-type") == "revisit":
        length_match = re.search(
            r"(?im)^content-length: *([0-9]+)", http_headers.decode("latin-1")
        )
        payload = None
        size = _number(length_match and length_match[1])
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = base32(hashlib.sha1(payload).digest())
        if digest_match and digest_match[1] != digest:
            raise StoreError(
                f"The payload of {headers.get('warc-record-id')} does not match its digest."
            )
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "page_id": _number(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _number(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record as a dict matching `RECORD_SCHEMA`.

    Payloads are verified against their digest. Revisit records have no payload, so their digest is returned unverified.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        headers = _read_headers(stream)
        length = _number(headers.get("content-length"))
        if not line.startswith(b"WARC/") or length is None or length < 0:
            raise StoreError("No WARC record starts where one should.")
        block = stream.read(length)
        if len(block) < length:
            raise StoreError(f"The record {headers.get('warc-record-id')} is cut off.")
        yield _parse_record(headers, block)
