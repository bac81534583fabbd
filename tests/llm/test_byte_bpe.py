import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from recorte.errors import SettingsError
from recorte.llm import batches, byte_bpe, queries, recipe
from recorte.llm.pretokens import SPLIT_PATTERN, character_classes, find_pretoken_starts
from recorte.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, read_table_rows

EDGE_CASE_CHARS = "  \n\t '''stremvldS1٣!.é漢🙂"


def load_reference_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(recipe.get_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_byte_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    encoding = load_reference_encoding()
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), max_size=4))
def test_pretokenization_matches_split_regex(texts):
    data, offsets = batches.flatten_bytes(pa.array(texts, pa.string()))
    starts = find_pretoken_starts(data, offsets, character_classes())
    pretokens = batches.binary_array(data, np.append(starts, len(data))).to_pylist()
    assert pretokens == [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text("aabeéthn漢", min_size=1, max_size=12).flatmap(
            lambda s: st.sampled_from([s, s * 40])
        )
    )
)
def test_merges_match_tiktoken_for_short_and_long_pretokens(
    vocabulary, expected_ids, words
):
    assert vocabulary.encode(pa.array(words, pa.binary())).to_pylist() == list(
        map(expected_ids, words)
    )


def test_full_cache_does_not_affect_encoding(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 60)
    cache = []
    for words in (
        ["kalomi", "neru"],
        ["neru", "satevo", "zupé", "neru"],
        ["zupé", "kalomi"],
        [],
    ):
        ids = batches.encode_once(
            pa.array(words, pa.binary()), vocabulary.encode, cache
        )
        assert ids.to_pylist() == list(map(expected_ids, words))
    assert len(cache) == 1


@pytest.mark.parametrize("chunk_bytes, overlap_bytes", [(65_536, 256), (61, 32)])
def test_edge_case_rows_match_tiktoken(
    spark, vocabulary, expected_ids, chunk_bytes, overlap_bytes
):
    rows = edge_case_rows()
    encoded_df = byte_bpe.encode(
        documents(spark, rows),
        vocabulary,
        ["doc_id"],
        ["ids", "decoded"],
        chunk_bytes,
        overlap_bytes,
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_handles_arbitrary_chunk_boundaries_and_multi_chunk_pretokens(
    spark, vocabulary, expected_ids
):
    rng = random.Random(3)

    def generate_text() -> str:
        return "".join(
            rng.choice(EDGE_CASE_CHARS) * rng.choice([1] * 12 + [2, 19, 33, 150])
            for _ in range(80)
        )

    rows = [(doc_id, generate_text()) for doc_id in range(300)]
    encoded_df = byte_bpe.encode(
        documents(spark, rows), vocabulary, chunk_bytes=37, overlap_bytes=32
    )
    assert_same_rows(
        encoded_df, [(doc_id, expected_ids(text)) for doc_id, text in rows]
    )


def test_multilingual_vocabulary_matches_tiktoken_across_unicode_planes(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in [*range(0, 0xD800, 5), *range(0xE000, 0x33500, 7)]
    )
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, text)]), Vocabulary.load(recipe.get_tokenizer_path(name))
    )
    assert encoded_df.first().ids == load_reference_encoding(name).encode_ordinary(text)


def test_decode_preserves_partial_utf8_sequences(spark, vocabulary, expected_ids):
    ids = expected_ids("漢")
    rows = [
        (1, ids),
        (2, ids[:1]),
        (3, []),
        (4, None),
        (5, [7, None]),
        (6, [10**6]),
        (7, [-1]),
    ]
    df = spark.createDataFrame(rows, "key int, ids array<int>")
    expected = [
        (1, "漢".encode()),
        (2, b"\xe6"),
        (3, b""),
        (4, None),
        (5, None),
        (6, None),
        (7, None),
    ]
    assert_same_rows(
        df.select("key", byte_bpe.decode(col("ids"), vocabulary)), expected
    )


def test_handles_column_name_collisions_and_invalid_utf8(
    spark, vocabulary, expected_ids
):
    docs = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text, 2 AS ids, 3 AS key, 4 AS data"
    )
    (row,) = byte_bpe.encode(docs, vocabulary, ["ids", "key", "data"]).collect()
    assert row.asDict() == {
        "ids_origem": 2,
        "key": 3,
        "data": 4,
        "ids": expected_ids("a�b"),
    }


def test_handles_empty_input_and_rejects_invalid_settings(spark, vocabulary):
    assert byte_bpe.encode(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(SettingsError):
        byte_bpe.encode(documents(spark, []), vocabulary, overlap_bytes=8)
    with pytest.raises(SettingsError):
        Vocabulary({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, tables, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(tables, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, tables), expected)
