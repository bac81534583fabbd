"""Read and write token ids as binary files of patched frame-of-reference (PFOR) blocks, sorted by `doc_id`.

A token folder contains `shards/` and a Parquet table `manifest`, which lists each shard's `file`, its `documents` and
`tokens` counts, its `doc_id` range, and its `start` offset in the global token stream. Readers only open files listed
in the manifest, so orphan files from failed tasks are never read. The shard layout is (little-endian):

    blocks          the concatenated token ids of all documents
    block index     the start offset of each block and the end offset of the last, 8 bytes each
    document index  per document: id (8 bytes), non-null id flag (1 byte) and token count (4 bytes)
    trailer         the block and document counts, 8 bytes each, and the magic bytes `TOKPFOR1`
"""

import itertools
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from recorte.errors import StoreError
from recorte.llm import pfor
from recorte.llm.batches import (
    encode_once,
    concat_lists,
    list_array,
    lengths_to_offsets,
    packed_ids,
    iter_size_bounded_ranges,
    slice_batches,
    split_words,
)
from recorte.operators.ranking import with_running_total
from recorte.sinks.parquet import write_parquet
from recorte.sources.filesystem import (
    exists,
    qualify_path,
    resolve_filesystem,
    whole_file,
)
from recorte.workspace import stage

MAGIC_BYTES = b"TOKPFOR1"
TRAILER_FORMAT = "<QQ8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
DOCUMENT_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])
SHARD_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "sequence": pa.int32(),
        "file": pa.string(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
    }
)
# `tokenizers` uses about 100 times the input size in memory per call, and is fastest when that fits in the CPU cache.
BYTES_PER_CALL = 512
TOKENS_PER_READ = 1 << 18

Encoder = Callable[[pa.Array], pa.ListArray]


class HuggingFaceEncoder:
    """Encodes texts with a tokenizer loaded from a `tokenizers` JSON file, without adding special tokens.

    Set `by_word` only if the tokenizer discards whitespace and never uses context across it. Each distinct word is then
    encoded only once per Python worker, which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        # Per-worker cache: each Python worker has its own copy of a broadcast value, which persists across tasks.
        self._worker = spark.sparkContext.broadcast({"memo": []})
        self._by_word = by_word

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode(texts)
        words, offsets = split_words(texts)
        return concat_lists(
            encode_once(words, self._encode, self._worker.value["memo"]), offsets
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        cache = self._worker.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(self._definition.value)
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for low, high in iter_size_bounded_ranges(
            pc.binary_length(texts).to_numpy(), BYTES_PER_CALL
        ):
            encoding = cache["tokenizer"].encode(
                strings[low:high], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=high - low)
            )
        return list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new `folder` in ascending `doc_id` order.

    Documents are range-partitioned by id, and each task streams its partition into shards of about `shard_tokens`
    tokens. A block's bit width covers the given `percentile` of its values. A null or empty text is encoded as just
    `end_id`. Null ids sort last, ties on id are broken by a hash of the text, and duplicate rows are all written. Other
    columns are dropped. Empty input produces no shards. A text is never split across shards, so a task holds all the
    ids of a very long text in memory.
    """
    root = qualify_path(docs.sparkSession, folder)
    if exists(f"{root}/manifest"):
        raise StoreError(f"{folder} already holds token files.")
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    # The last two sort keys let a skewed id, or a heavily duplicated row, span several partitions.
    sort_keys = [col("doc_id").asc_nulls_last(), "digest", "origin"]
    sorted_df = (
        docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_documents(batch, encoder, end_id)
            for batch in slice_batches(batches, "text")
        )
        partition_id = TaskContext.get().partitionId()
        for sequence, first_batch in enumerate(encoded):
            file = f"shards/{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.pfor"
            with whole_file(*resolve_filesystem(f"{root}/{file}")) as stream:
                index = _write_shard(
                    stream,
                    itertools.chain([first_batch], encoded),
                    percentile,
                    shard_tokens,
                )
            doc_ids = index["doc_id"][index["has_id"]]
            id_range = (doc_ids[0], doc_ids[-1]) if len(doc_ids) else (None, None)
            manifest_row = (
                partition_id,
                sequence,
                file,
                len(index),
                int(index["tokens"].sum()),
                *id_range,
            )
            yield pa.record_batch([[value] for value in manifest_row], SHARD_SCHEMA)

    shards = stage(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(SHARD_SCHEMA))
    )
    manifest_df = with_running_total(
        shards, [], ["task", "sequence"], floor(col("task") / 1024), col("tokens")
    )
    start = col("running_total") - col("tokens")
    write_parquet(
        manifest_df.select(*SHARD_SCHEMA.names[2:], start.alias("start")),
        f"{root}/manifest",
    )


def _encode_documents(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index entries and the concatenated token ids of a batch."""
    ids = encoder(batch["text"])
    lengths = ids.value_lengths().to_numpy()
    entries = np.empty(len(batch), DOCUMENT_INDEX_DTYPE)
    entries["doc_id"], entries["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    entries["tokens"] = lengths + 1
    return entries, np.insert(
        ids.flatten().to_numpy().astype(np.uint32), np.cumsum(lengths), end_id
    )


def _write_shard(
    stream: pa.NativeFile,
    encoded: Iterator[tuple[np.ndarray, np.ndarray]],
    percentile: float,
    shard_tokens: int,
) -> np.ndarray:
    """Write documents from `encoded` until the shard is full, and return its document index."""
    index = []
    sizes = []
    pending = np.empty(0, np.uint32)
    n_tokens = 0

    def write_blocks(values: np.ndarray) -> None:
        data, block_sizes = pfor.pack_blocks(values, percentile)
        stream.write(data)
        sizes.append(block_sizes)

    for entries, ids in encoded:
        index.append(entries)
        pending = np.concatenate([pending, ids])
        n_tokens = n_tokens + len(ids)
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % pfor.BLOCK_VALUES]
        )
        write_blocks(full_blocks)
        if n_tokens >= shard_tokens:
            break
    write_blocks(pending)
    block_starts = lengths_to_offsets(np.concatenate(sizes)).astype("<i8")
    index = np.concatenate(index)
    trailer = struct.pack(
        TRAILER_FORMAT, len(block_starts) - 1, len(index), MAGIC_BYTES
    )
    stream.write(block_starts.tobytes() + index.tobytes() + trailer)
    return index


class Shard:
    """Random-access reader for an open shard. Only the indexes are kept in memory, and blocks are read on demand."""

    def __init__(self, file: pa.NativeFile, name: str):
        trailer_offset = file.size() - TRAILER_BYTES
        if trailer_offset < 0 or not (
            trailer := file.read_at(TRAILER_BYTES, trailer_offset)
        ).endswith(MAGIC_BYTES):
            raise StoreError(f"{name} is not a whole token file.")
        n_blocks, n_documents, _ = struct.unpack(TRAILER_FORMAT, trailer)
        index_size = 8 * (n_blocks + 1) + DOCUMENT_INDEX_DTYPE.itemsize * n_documents
        indexes = file.read_at(index_size, trailer_offset - index_size)
        self._file = file
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            indexes, DOCUMENT_INDEX_DTYPE, offset=self._block_starts.nbytes
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`) of the shard."""
        first_block, offset = divmod(start, pfor.BLOCK_VALUES)
        starts = self._block_starts[first_block : (stop - 1) // pfor.BLOCK_VALUES + 2]
        data = np.frombuffer(
            self._file.read_at(starts[-1] - starts[0], starts[0]), np.uint8
        )
        return pfor.unpack_blocks(data, starts[:-1] - starts[0])[
            offset : offset + stop - start
        ]


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the `doc_id`, `start`, `n_tokens` and `ids` (including the end id) of each document in a token folder.

    `start` is the document's offset in the global token stream. `doc_ids` is an inclusive range filter: shards and
    blocks outside it are never opened or decoded. With `packed`, `ids` is a binary column of little-endian unsigned
    32-bit integers instead of an array.
    """
    root = qualify_path(spark, folder)
    shards = spark.read.parquet(f"{root}/manifest")
    if doc_ids:
        shards = shards.where(
            (col("last_id") >= doc_ids[0]) & (col("first_id") <= doc_ids[1])
        )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read = partial(_read_shards, root=root, doc_ids=doc_ids, packed=packed)
    return (
        shards.select("file", "start")
        .repartitionByRange(max(shards.count(), 1), "start")
        .mapInArrow(read, schema)
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    root: str,
    doc_ids: tuple[int, int] | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{base_path}/{manifest_row['file']}") as file:
            shard = Shard(file, manifest_row["file"])
            entries, offsets = shard.documents, lengths_to_offsets(
                shard.documents["tokens"]
            )
            if doc_ids:
                non_null_ids = entries["doc_id"][entries["has_id"]]
                low, high = np.searchsorted(non_null_ids, doc_ids[0]), np.searchsorted(
                    non_null_ids, doc_ids[1], "right"
                )
                entries, offsets = entries[low:high], offsets[low : high + 1]
            for low, high in iter_size_bounded_ranges(
                entries["tokens"], TOKENS_PER_READ
            ):
                bounds = offsets[low : high + 1]
                ids = list_array(
                    shard.tokens(bounds[0], bounds[-1]).view(np.int32),
                    bounds - bounds[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"][low:high].copy(),
                            mask=~entries["has_id"][low:high],
                        ),
                        "start": manifest_row["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": packed_ids(ids) if packed else ids,
                    }
                )
