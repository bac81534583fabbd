import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from recorte.errors import StoreError
from recorte.llm import batches, pfor, queries, recipe
from recorte.llm.token_files import (
    HuggingFaceEncoder,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_table_rows


def load_reference_tokenizer(name: str = "word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(spark):
    return recipe.load_word_encoder(spark)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
            st.integers(1, 90),
        )
    ),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(runs, percentile):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    data, sizes = pfor.pack_blocks(values, percentile)
    assert len(data) == sizes.sum()
    assert (
        pfor.unpack_blocks(data, batches.lengths_to_offsets(sizes)[:-1])[
            : len(values)
        ].tolist()
        == values.tolist()
    )


def test_outliers_are_patched_without_increasing_block_bit_width():
    values = 40_000 + np.arange(128) % 8
    values[[5, 77]] = 40_000 + (300 << 3), 2**32 - 1
    data, _ = pfor.pack_blocks(values)
    assert data[:7].view(pfor.HEADER_DTYPE).tolist() == [(40_000, 3, 2, 4)]
    assert data[7 + 3 * 16 :][:6].tolist() == [5, 44, 1, 0, 0, 77]
    assert len(data) == 7 + 3 * 16 + 2 * 5
    assert pfor.unpack_blocks(data, np.array([0])).tolist() == values.tolist()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name, by_word):
    rows = edge_case_rows()
    tokenize = load_reference_tokenizer(name)
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["digest", "origin", "start", "ids"], lit("x"))
    )
    write_token_files(
        docs,
        str(tmp_path),
        HuggingFaceEncoder(spark, recipe.get_tokenizer_path(name), by_word),
        1,
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [(key, tokenize(text)) for key, text in rows],
    )
    assert [row.doc_id for row in stored] == [key for key, _ in rows]
    assert [row.start for row in stored] == batches.lengths_to_offsets(
        [len(row.ids) for row in stored]
    )[:-1].tolist()


def test_range_read_skips_unrelated_shards(spark, tmp_path, encoder, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rows = [(key, prose(key, 40)) for key in range(-20, 100)]
    tokenize = load_reference_tokenizer()
    write_token_files(
        documents(spark, rows), str(tmp_path), encoder, 1, shard_tokens=3000
    )
    shards = spark.read.parquet(f"{tmp_path}/manifest").orderBy("start").collect()
    assert len(shards) > 2
    # Simulate a truncated shard and an orphaned file from a failed task.
    (tmp_path / shards[-1].file).write_bytes(b"cut off")
    (tmp_path / "shards" / "000000-0000-lost.pfor").write_bytes(
        (tmp_path / shards[0].file).read_bytes()
    )

    actual = read_token_files(spark, str(tmp_path), doc_ids=(3, 40))
    assert_same_rows(
        actual.select("doc_id", "ids"),
        [(key, tokenize(text)) for key, text in rows if 3 <= key <= 40],
    )
    with pytest.raises(Exception, match="not a whole token file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_duplicate_rows_are_spread_across_tasks(
    spark, tmp_path, encoder, session_option
):
    session_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(spark, [(7, "same text")] * 900, partitions=6),
        str(tmp_path),
        encoder,
        1,
    )
    assert spark.read.parquet(f"{tmp_path}/manifest").count() > 2
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 2700, 3))


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), str(tmp_path), encoder, 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(StoreError):
        write_token_files(documents(spark, []), str(tmp_path), encoder, 1)


def test_query_returns_checksums_of_stored_tokens(spark, tables):
    expected = []
    start = 0
    tokenize = load_reference_tokenizer()
    for key, text in sorted(read_table_rows(tables, "documents", "doc_id", "text")):
        ids = np.array(tokenize(text), "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, tables), expected)
