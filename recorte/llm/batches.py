"""Executor-side Arrow helpers for size-bounded batch slicing and ragged arrays stored as flat values with offsets."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is processed in slices of this size so that task memory does not depend on Spark's batch size.
SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20
TOKEN_IDS = pa.list_(pa.int32())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return itertools.pairwise(
        [0, *boundaries.tolist(), len(values)] if len(values) else []
    )


def iter_size_bounded_ranges(
    sizes: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges whose total size exceeds `limit` by at most the size of their last item."""
    return iter_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str, size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about `size` bytes (default `SLICE_BYTES`) in column `name`."""
    for batch in batches:
        for start, stop in iter_size_bounded_ranges(
            pc.binary_length(batch[name]).fill_null(0).to_numpy(), size or SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at the given byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def packed_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialise each list of ids as little-endian unsigned 32-bit integers."""
    return binary_array(
        ids.flatten().to_numpy().astype("<u4"),
        4 * lengths_to_offsets(ids.value_lengths().to_numpy()),
    )


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets. Nulls yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten().cast(pa.binary()), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


def join_words(
    words: pa.BinaryArray, offsets: np.ndarray, separator: bytes = b" "
) -> pa.BinaryArray:
    """Join the words between each pair of consecutive `offsets` with `separator`."""
    return pc.binary_join(list_array(words, offsets), separator)


def xxh64(values: pa.BinaryArray, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    hashes = map(
        xxhash.xxh64_intdigest,
        values.to_numpy(zero_copy_only=False),
        itertools.repeat(seed),
    )
    return np.fromiter(hashes, np.uint64, len(values))


def encode_once(
    pieces: pa.BinaryArray,
    encode: Callable[[pa.BinaryArray], pa.ListArray],
    memo: list[pa.RecordBatch],
) -> pa.ListArray:
    """Return the token ids of each piece, calling `encode` only on distinct pieces that are not cached in `memo`.

    `memo` starts as an empty list and is updated in place, up to `MEMO_BYTES`. Caching never affects the result.
    """
    dict_encoded = pieces.dictionary_encode()
    cache = pa.Table.from_batches(
        memo, pa.schema({"piece": pa.binary(), "ids": TOKEN_IDS})
    )
    dict_indices = pc.index_in(cache["piece"], value_set=dict_encoded.dictionary)
    hit_indices = dict_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
    uncached_pieces = dict_encoded.dictionary.take(miss_indices)
    new_entries = pa.record_batch(
        [uncached_pieces, encode(uncached_pieces)], cache.schema
    )
    if len(new_entries) and cache.nbytes + new_entries.nbytes <= MEMO_BYTES:
        memo.append(new_entries)
    ids = pa.concat_arrays(
        [*cache["ids"].filter(dict_indices.is_valid()).chunks, new_entries["ids"]]
    )
    return ids.take(
        np.argsort(np.concatenate([hit_indices, miss_indices]))[dict_encoded.indices]
    )
