import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from recorte.errors import StoreError
from recorte.llm import queries, warc, web_archives, zip_directory
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, read_table_rows

SCHEMA = "page_id long, url string, html string"
COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def reference_records(rows):
    max_id_by_html = {}
    for key, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        max_id_by_html[html or ""] = key
    for key, _, html in rows:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield key, len(payload), digest, *(
            ("response", None) if key == original_id else ("revisit", original_id)
        )


def record(key: int) -> bytes:
    payload = prose(key, 50).encode()
    page = {
        "page_id": key,
        "url": f"https://example.org/{key % 2}/{key}",
        "payload": payload,
        "original": None,
    }
    return warc.build_page_record(
        {**page, "digest": hashlib.sha1(payload).digest()}, "2024-01-01T00:00:00Z"
    )


def paths(spark, *files):
    return spark.createDataFrame(
        [(file and f"file:{file}",) for file in files], "path string"
    )


def test_edge_case_pages_round_trip_across_packages(spark, tmp_path, as_if_large):
    rows = [
        (key, f"https://example.org/{key}", prose(key % 40 if key % 3 else 0, 60))
        for key in range(150)
    ]
    rows += [
        (-1, None, None),
        (-2, "", ""),
        (None, "x", prose(0, 60)),
        (None, "y", "alone"),
        *[(-3, "z", "twin")] * 2,
    ]
    # A page that injects WARC headers and record delimiters through its URL and body.
    rows += [
        (
            -4,
            "https://example.org/a b\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\n\r\n漢🙂" * 90_000,
        )
    ]
    pages = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["digest", "original", "payload"], lit(1))
    )
    web_archives.write_packages(pages, str(tmp_path), package_bytes=4000)
    packages = web_archives.list_written_packages(spark, str(tmp_path))
    records = web_archives.read_packages(packages, range_bytes=2000).checkpoint()

    assert packages.count() > 8
    assert_same_rows(records.select(COLUMNS), reference_records(rows))
    resolved = web_archives.resolve_revisit_payloads(records).collect()
    payloads = [(key, (html or "").encode()) for key, _, html in rows]
    assert_same_rows([(row.page_id, row.payload) for row in resolved], payloads)
    responses = {
        row.record_id: row.page_id for row in resolved if row.record_type == "response"
    }
    assert all(
        responses[row.refers_to_record] == row.refers_to
        for row in resolved
        if row.record_type == "revisit"
    )


def test_non_utf8_url_is_percent_encoded(spark, tmp_path):
    urls = [
        (1, "https://example.org/café".encode("latin-1")),
        (2, b"https://example.org/\xff\xc3\xa9"),
    ]
    pages = spark.createDataFrame(urls, "page_id long, url binary").selectExpr(
        "page_id", "string(url) url", "'x' html"
    )
    web_archives.write_packages(pages, str(tmp_path))
    records = web_archives.read_packages(
        web_archives.list_written_packages(spark, str(tmp_path))
    )
    expected = [("https://example.org/caf%E9", 2), ("https://example.org/%FFé", None)]
    assert_same_rows(records.select("url", "refers_to"), expected)


def test_package_is_readable_by_standard_tools(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "https://www.b.example/x", "one"), (2, "http://a.example", "two")], SCHEMA
    )
    web_archives.write_packages(pages.coalesce(1), str(tmp_path))
    with zipfile.ZipFile(*tmp_path.glob("packages/*.wacz")) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        lines = [
            line.split(" ", 2)
            for line in package.read("indexes/index.cdxj").decode().splitlines()
        ]
        entry = json.loads(lines[0][2])
        compressed_record = package.read(f"archive/{entry['filename']}")[
            entry["offset"] :
        ][: entry["length"]]
    assert [key for key, _, _ in lines] == ["example,a)/", "example,b)/x"]
    assert gzip.decompress(compressed_record).endswith(b"\r\n\r\ntwo\r\n\r\n")


@pytest.mark.parametrize("zip64_from", [10, 2**31])
def test_reads_zip_and_zip64_central_directories(tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"12345" * 9,
        "tiny": b"1",
        "páginas/deflated": b"abc" * 900_000,
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"a comment with the signature PK\x05\x06 in it, and room for a record after that"
        for name, data in contents.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if "deflated" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_from == 10)

    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        for member, (name, data) in zip(
            zip_directory.members(file), contents.items(), strict=True
        ):
            start = zip_directory.get_data_offset(file, member)
            stream = zip_directory.open_range(
                file, start, member.stored_size, member.method, gzipped=False
            )
            assert (member.name, member.size, stream.read()) == (name, len(data), data)


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.members(file)
        assert member.header_offset == 5 << 30
        assert (
            file.read_at(member.size, zip_directory.get_data_offset(file, member))
            == b"away"
        )


def test_reads_third_party_packages_and_filters_by_url_prefix(spark, tmp_path):
    compressed_records, offset, index = (
        [gzip.compress(record(key)) for key in range(10)],
        0,
        "",
    )
    for key, data in enumerate(compressed_records):
        entry = {
            "url": f"https://example.org/{key % 2}/{key}",
            "offset": str(offset),
            "length": str(len(data)),
        }
        index += f"key 2024 {json.dumps({**entry, 'filename': 'a.warc.gz'})}\n" * (
            key != 4
        )
        offset += len(data)

    def write_package(name, records):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr(
                "indexes/index.cdx.gz",
                gzip.compress(index.encode()),
                zipfile.ZIP_DEFLATED,
            )
            archive.writestr("archive/a.warc.gz", b"".join(records))
            archive.writestr("archive/unindexed.warc", record(10) + record(11))
            archive.writestr(
                "archive/deflated.warc", record(12) + record(13), zipfile.ZIP_DEFLATED
            )
        return paths(spark, tmp_path / name, None)

    all_records = web_archives.read_packages(
        write_package("whole.wacz", compressed_records), range_bytes=700
    )
    assert sorted(row.page_id for row in all_records.collect()) == list(range(14))
    # Zero out the even-numbered records so that the read succeeds only if it skips them.
    corrupt_paths = write_package(
        "damaged.wacz",
        [
            data if key % 2 else bytes(len(data))
            for key, data in enumerate(compressed_records)
        ],
    )
    filtered_records = web_archives.read_packages(
        corrupt_paths, url_prefix="https://example.org/1/"
    )
    assert sorted(row.page_id for row in filtered_records.collect()) == list(
        range(1, 14, 2)
    )
    with pytest.raises(Exception, match=r"damaged\.wacz cannot be read"):
        web_archives.read_packages(corrupt_paths).collect()


def test_rejects_corrupt_input():
    valid_record = record(1)
    for corrupt_data in (
        valid_record[:-20],
        valid_record[:-9] + b"X" + valid_record[-8:],
        b"junk\r\n" + valid_record,
    ):
        with pytest.raises(StoreError):
            list(warc.read_records(io.BytesIO(corrupt_data)))
    for corrupt_data in (b"", b"PK\x05\x06", b"PK\x03\x04" + bytes(99)):
        with pytest.raises(StoreError):
            list(zip_directory.members(pa.BufferReader(corrupt_data)))


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    web_archives.write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (
        web_archives.read_packages(
            web_archives.list_written_packages(spark, str(tmp_path))
        ).collect()
        == []
    )
    with pytest.raises(StoreError):
        web_archives.write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path))


def test_query_returns_record_metadata_for_every_page(spark, tables):
    rows = read_table_rows(tables, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.web_archive_round_trip(spark, tables), reference_records(rows)
    )
