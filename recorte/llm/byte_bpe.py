"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk may start in the middle
of a pre-token, so its first boundaries can be wrong. Once it shares a boundary with the previous chunk, all later
boundaries agree. Chunks are merged at that boundary (the seam), the resulting segments are repartitioned and encoded,
and their ids are concatenated. Texts that fit in one chunk are encoded without a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from recorte.errors import SettingsError
from recorte.frames import column, rename_conflicting_columns
from recorte.llm.batches import (
    binary_array,
    encode_once,
    flatten_bytes,
    concat_lists,
    list_array,
    packed_ids,
    slice_batches,
)
from recorte.llm.pretokens import CONTEXT_BYTES, character_classes, find_pretoken_starts
from recorte.llm.vocabulary import Vocabulary

OUTPUT_TYPES = {
    "ids": ArrayType(IntegerType()),
    "packed_ids": BinaryType(),
    "decoded": BinaryType(),
}

Batches = Iterator[pa.RecordBatch]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("ids",),
    chunk_bytes: int = 65_536,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Encode each `text` in full, without special tokens. Returns `keep_cols` and any of these `outputs`:

    * `ids`, an array of integers;
    * `packed_ids`, the ids serialised as little-endian unsigned 32-bit integers;
    * `decoded`, the bytes that the ids decode to, for checking the round trip in the same pass.

    Each input row produces one output row, including duplicates and rows with a null id. A null text is treated as
    empty and has no ids. Invalid UTF-8 is replaced with U+FFFD. A kept column whose name conflicts with an output gets
    the suffix `_origem`. Empty input produces no rows.
    """
    if not 2 * CONTEXT_BYTES <= overlap_bytes <= chunk_bytes:
        raise SettingsError(
            f"The overlap must be from {2 * CONTEXT_BYTES} bytes to the size of a chunk."
        )
    key_names = rename_conflicting_columns(
        docs.select(*map(column, keep_cols)), outputs
    ).columns
    key = struct(
        *(column(old).alias(new) for old, new in zip(keep_cols, key_names, strict=True))
    ).alias("key")
    text = coalesce(col("text").cast("string"), lit(""))
    data = make_valid_utf8(text).cast("binary").alias("data")
    is_long = octet_length(text) > chunk_bytes
    short_docs = docs.filter(~is_long).select(key, data)
    long_docs = docs.filter(is_long).select(key, data)

    sc = docs.sparkSession.sparkContext
    encoder = _Encoder(
        vocabulary, outputs, sc.broadcast(character_classes()), sc.broadcast([])
    )
    schema = StructType(
        [
            short_docs.schema["key"],
            *(StructField(name, OUTPUT_TYPES[name]) for name in outputs),
        ]
    )
    encoded_long = _encode_in_chunks(
        long_docs, encoder, chunk_bytes, overlap_bytes
    ).mapInArrow(encoder.finish, schema)
    return (
        short_docs.mapInArrow(encoder.encode_texts, schema)
        .union(encoded_long)
        .select("key.*", *outputs)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes. Returns null if `ids` is null or has a null or unknown id.

    The result is binary rather than a string because a token may end in the middle of a character.
    """

    def concatenate(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(concatenate, BinaryType())(ids)


def _encode_in_chunks(
    texts: DataFrame, encoder: "_Encoder", chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Encode texts in overlapping chunks and return the `key` and `ids` of each text."""
    texts = texts.select(
        struct("key", sha2("data", 256).alias("digest")).alias("text"), "data"
    )
    chunk_schema = texts.select(
        "*", lit(0).alias("start"), lit(0).alias("trusted_end")
    ).schema
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, size=chunk_bytes, overlap=overlap_bytes),
        chunk_schema,
    )
    # This shuffle both distributes the chunks across tasks and deduplicates repeated rows.
    chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    pretokenised = chunks.mapInArrow(
        encoder.pretokenise, _add_int_array_field(chunks.schema, "bounds")
    )
    segments = _merge_chunks(pretokenised).repartition("text", "seam")
    encoded = segments.mapInArrow(
        encoder.encode_segments, _add_int_array_field(segments.schema[:3], "ids")
    )
    sorted_segments = array_sort(collect_list(struct("seam", "ids")))
    merged = encoded.groupBy("text", "copies").agg(
        flatten(sorted_segments["ids"]).alias("ids")
    )
    return merged.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "text.key", "ids"
    )


def _add_int_array_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, ArrayType(IntegerType()))])


def _split_into_chunks(batches: Batches, size: int, overlap: int) -> Batches:
    """Split texts into character-aligned chunks. Boundaries from `trusted_end` on may be artefacts of the split."""

    def align_to_char(data: bytes, pos: int) -> int:
        while pos < len(data) and data[pos] & 0xC0 == 0x80:
            pos += 1
        return pos

    for batch in batches:
        for row, value in enumerate(batch["data"]):
            data = value.as_py()
            unaligned_starts = range(0, max(len(data) - overlap, 1), size)
            starts = [align_to_char(data, pos) for pos in unaligned_starts]
            ends = [
                align_to_char(data, pos + size + overlap) for pos in unaligned_starts
            ]
            trusted_ends = [
                pos + overlap - CONTEXT_BYTES for pos in unaligned_starts[1:]
            ] + [len(data)]
            chunks = [data[start:end] for start, end in zip(starts, ends, strict=True)]
            yield pa.record_batch(
                {
                    "text": batch["text"].take([row] * len(starts)),
                    "data": pa.array(chunks, value.type),
                    "start": pa.array(starts, pa.int32()),
                    "trusted_end": pa.array(trusted_ends, pa.int32()),
                }
            )


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge chunks into segments between seams, with their bytes in `parts` and absolute pre-token `bounds`.

    A seam is the first boundary shared by two adjacent chunks. If one pre-token spans the entire overlap, there is no
    seam: both chunks belong to the same segment, and the later chunk is used from the earlier one's `trusted_end`.
    """
    window = Window.partitionBy("text").orderBy("start")
    shared_bounds = array_intersect(
        F.filter("earlier_bounds", lambda bound: bound >= col("start")), "bounds"
    )
    trimmed_data = substring(
        "data", col("first") - col("start") + 1, col("stop") - col("first")
    )
    trimmed_bounds = F.filter(
        "bounds", lambda bound: (bound >= col("first")) & (bound < col("stop"))
    )
    part = struct("start", trimmed_data.alias("data"), trimmed_bounds.alias("bounds"))
    return (
        chunks.withColumn("earlier_bounds", lag("bounds").over(window))
        .withColumn(
            "seam", when(col("start") == 0, 0).otherwise(array_min(shared_bounds))
        )
        .withColumn("first", coalesce("seam", lag("trusted_end").over(window)))
        .withColumn("stop", coalesce(lead("first").over(window), "trusted_end"))
        .withColumn("seam", F.max("seam").over(window))
        .groupBy("text", "copies", "seam")
        .agg(array_sort(collect_list(part)).alias("own"))
        .select(
            "text",
            "copies",
            "seam",
            col("own.data").alias("parts"),
            flatten("own.bounds").alias("bounds"),
        )
    )


class _Encoder:
    """Executor-side encoding steps. Each Python worker has its own copy of the `memo` cache, shared by its tasks."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        outputs: Sequence[str],
        char_classes: Broadcast,
        memo: Broadcast,
    ):
        self._vocabulary = vocabulary
        self._outputs = outputs
        self._classes = char_classes
        self._memo = memo

    def encode_texts(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            starts = find_pretoken_starts(data, offsets, self._classes.value)
            yield self._result(batch["key"], self._encode(data, offsets, starts))

    def pretokenise(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            starts = find_pretoken_starts(data, offsets, self._classes.value)
            chunk_indices = np.searchsorted(offsets, starts, "right") - 1
            bounds = (
                starts
                - offsets[chunk_indices]
                + batch["start"].to_numpy()[chunk_indices]
            ).astype(np.int32)
            is_trusted = bounds < batch["trusted_end"].to_numpy()[chunk_indices]
            chunk_offsets = np.searchsorted(
                chunk_indices[is_trusted], np.arange(len(offsets))
            )
            yield batch.append_column(
                "bounds", list_array(bounds[is_trusted], chunk_offsets)
            )

    def encode_segments(self, batches: Batches) -> Batches:
        concatenated = (
            batch.append_column("data", pc.binary_join(batch["parts"], b""))
            for batch in batches
        )
        for batch in slice_batches(concatenated, "data"):
            data, offsets = flatten_bytes(batch["data"])
            shifts = np.repeat(
                offsets[:-1] - batch["seam"].to_numpy(), batch["bounds"].value_lengths()
            )
            ids = self._encode(
                data, offsets, batch["bounds"].flatten().to_numpy() + shifts
            )
            yield batch.select(["text", "copies", "seam"]).append_column("ids", ids)

    def finish(self, batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield self._result(
                    batch["key"].slice(row, 1), batch["ids"].slice(row, 1)
                )

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> pa.ListArray:
        ids = encode_once(
            binary_array(data, np.append(starts, len(data))),
            self._vocabulary.encode,
            self._memo.value,
        )
        return concat_lists(ids, np.searchsorted(starts, offsets))

    def _result(self, keys: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        converters = {
            "ids": lambda x: x,
            "packed_ids": packed_ids,
            "decoded": self._vocabulary.decode,
        }
        return pa.record_batch(
            {"key": keys, **{name: converters[name](ids) for name in self._outputs}}
        )
