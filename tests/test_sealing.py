"""Tests for file checksums (seals) and replica repair. The files and their corruption are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from recorte.cli import main
from recorte.stores import sealing
from recorte.stores.replicas import FileFolder, FileTable
from recorte.stores.sealing import Seal
from tests.comparison import assert_same_rows
from tests.seals_by_hand import reference_corrupt_ranges, reference_merkle_root
from tests.tables import make_df

BLOCK_SIZE = 7
RANDOM_BYTES = random.Random(0).randbytes(1_000)
ORIGINAL_FILES = {
    "intact": RANDOM_BYTES[:300],
    "deep/flipped.gz": RANDOM_BYTES,
    "cut": RANDOM_BYTES[:200],
    "grown": RANDOM_BYTES[:56],
    "_emptied": RANDOM_BYTES[:8],
    "lost": RANDOM_BYTES[:30],
    "empty": b"",
    "empty and lost": b"",
    "filled": b"",
}
REPLICA_FILES = {
    name: content for name, content in ORIGINAL_FILES.items() if "lost" not in name
} | {
    "deep/flipped.gz": RANDOM_BYTES[:500]
    + bytes([RANDOM_BYTES[500] ^ 1])
    + RANDOM_BYTES[501:],
    "cut": RANDOM_BYTES[:100],
    "grown": RANDOM_BYTES[:56] + bytes(40),
    "_emptied": b"",
    "filled": b"x",
    "stray": b"y",
}


@pytest.fixture(autouse=True)
def short_stretches(monkeypatch):
    monkeypatch.setattr(sealing, "DIGESTS_PER_ROW", 4)


def create_file_table(spark, files: dict) -> FileTable:
    return FileTable(
        make_df(spark, "arquivo string, conteudo binary", files.items()), ["arquivo"]
    )


def assert_corruption_located(seal: Seal, replica) -> None:
    expected_files = [
        (name, len(content), reference_merkle_root(content, BLOCK_SIZE))
        for name, content in ORIGINAL_FILES.items()
    ]
    assert_same_rows(seal.files, expected_files)
    all_files = ORIGINAL_FILES | REPLICA_FILES
    corrupt_ranges = {
        name: reference_corrupt_ranges(
            ORIGINAL_FILES.get(name, b""), REPLICA_FILES.get(name, b""), BLOCK_SIZE
        )
        for name in all_files
    }
    assert corrupt_ranges["deep/flipped.gz"] == {72: BLOCK_SIZE}
    assert_same_rows(
        seal.damage(replica),
        [
            (name, *entry)
            for name, ranges in corrupt_ranges.items()
            for entry in ranges.items()
        ],
    )


def test_table_repair_needs_only_corrupt_ranges_from_original(spark, tmp_path):
    seal = Seal.create(
        create_file_table(spark, ORIGINAL_FILES), f"{tmp_path}/seal", BLOCK_SIZE
    )
    replica = create_file_table(spark, REPLICA_FILES)
    assert_corruption_located(seal, replica)
    assert_same_rows(
        seal.mismatches(replica),
        zip((ORIGINAL_FILES | REPLICA_FILES).keys() - {"intact", "empty"}),
    )

    partial_originals = ORIGINAL_FILES | {
        "intact": None,
        "deep/flipped.gz": bytes(497) + RANDOM_BYTES[497:504],
    }
    corrupt_ranges = seal.damage(replica).checkpoint()
    repaired = seal.mend(
        replica,
        corrupt_ranges,
        create_file_table(spark, partial_originals),
        f"{tmp_path}/mended",
    )
    assert_same_rows(repaired.rows, ORIGINAL_FILES.items())
    with pytest.raises(Exception, match="no longer matches its seal: cut"):
        seal.mend(
            replica,
            corrupt_ranges,
            create_file_table(spark, ORIGINAL_FILES | {"cut": RANDOM_BYTES[:199]}),
            f"{tmp_path}/refused",
        )
    assert not list(tmp_path.glob("refused/_commits/*"))


def test_folder_is_verified_with_multiple_tasks_per_file_and_repaired(spark, tmp_path):
    for folder, files in {"original": ORIGINAL_FILES, "replica": REPLICA_FILES}.items():
        for name, content in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_bytes(content)
    seal_dir, replica_dir, original_dir, repaired_dir = (
        str(tmp_path / name) for name in ("seal", "replica", "original", "mended")
    )
    assert main(["seal", original_dir, seal_dir, "--range-bytes", str(BLOCK_SIZE)]) == 0
    assert_corruption_located(
        Seal(spark, seal_dir), replica := FileFolder.at(spark, replica_dir)
    )
    partition_ids = (
        replica.stretches(4 * BLOCK_SIZE)
        .filter("length = 1000")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() > 1

    assert main(["repair", seal_dir, replica_dir, original_dir, repaired_dir]) == 0
    for folder, files in {"mended": ORIGINAL_FILES, "replica": REPLICA_FILES}.items():
        paths = [path for path in (tmp_path / folder).rglob("*") if path.is_file()]
        assert {
            str(path.relative_to(tmp_path / folder)): path.read_bytes()
            for path in paths
        } == files


def test_empty_input_creates_empty_seal(spark, tmp_path):
    seal = Seal.create(create_file_table(spark, {}), str(tmp_path))
    assert (
        seal.files.collect()
        == seal.damage(create_file_table(spark, {})).collect()
        == []
    )
