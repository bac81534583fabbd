"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block. A later duplicate of
that window contains the same words at some position, so a rolling hash over all positions is guaranteed to match the
block. Each hit is extended in both directions by comparing the text itself, up to the neighbouring anchors. The
extended hits of a duplicate overlap and merge into the maximal span. Hashes only generate candidates, so the result is
exact.

The texts are shuffled once, into shards. Each shard and each hash bucket is its own Spark partition:

1. Each shard emits the hashes of its blocks and of all its positions.
2. Spark matches position hashes against block hashes and returns the hits.
3. Each shard emits the distinct excerpts around its hits, with their positions.
4. Spark sorts each bucket's excerpts by anchor and document. A single pass extends the hits into duplicate spans.
5. Each shard merges the spans and removes them.

One row per word would be many times larger than the text, so steps 1 and 3 emit one row of arrays per bucket. The
number of buckets is capped, which keeps those rows well filled at any corpus size. They are exploded after the shuffle,
where Spark's sort splits them further and spills if needed. To limit skew, the excerpts of a very common anchor are
split into single windows, which are bucketed by their own hashes.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from recorte.errors import SettingsError
from recorte.llm.batches import (
    binary_array,
    flatten_bytes,
    join_words,
    list_array,
    lengths_to_offsets,
    ranges,
    slice_batches,
    split_words,
    xxh64,
)

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string, copies long"
# A key consists of a bucket, a section of that bucket and a hash. The hash is packed above a 4-bit tag: three bits for
# ceil(log2(occurrences in the shard)), capped at MANY, and the lowest bit set if any occurrence is a block.
PROBES_SCHEMA = "address int, bucket int, sections array<byte>, hashes array<int>"
KEY_BITS, HASH_BITS = 36, 28
MANY = 7
COMMON_ANCHOR = 1024
# For each excerpt, `before` is the number of words preceding its anchor and `counts` is its number of entries in
# `places`. Its text is one line of `lines`, which is compressed because Spark's default codec barely shrinks prose.
EXCERPT_BATCH_SCHEMA = (
    "address int, bucket int, hash array<int>, before array<short>, first_id array<long>, counts array<int>, "
    "places array<int>, lines binary"
)
EXCERPT_SCHEMA = (
    "address int, hash int, before short, first_id long, places array<int>, text binary"
)
# A span of words in a shard that also occurs in document `first_id`.
SPAN_SCHEMA = "address int, start int, length int, first_id long"
TEXT_BYTES_PER_ROW = 2048
SHARDS_PER_SECTION = 4
NO_ID = np.iinfo(np.int64).max
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def plan_partitions(size: int, shard_bytes: int, cores: int) -> tuple[int, int, int]:
    """Return the number of shards, buckets and sections per bucket for `size` bytes of text.

    The bucket count is capped at what one shard can fill. Beyond that cap, sections keep hash collisions rare.
    """
    shards = max(size // shard_bytes + 1, cores)
    buckets = max(
        min(shards // SHARDS_PER_SECTION + 1, shard_bytes // TEXT_BYTES_PER_ROW), cores
    )
    return (
        shards,
        buckets,
        min(shards // (SHARDS_PER_SECTION * buckets) + 1, 1 << KEY_BITS - HASH_BITS),
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    For each input row, returns `doc_id`, `n_words`, `n_removed`, the maximal `removed` spans as end-exclusive word
    positions, and the remaining words, joined by single spaces, as `text`. Words are split on ASCII whitespace and
    compared exactly. Windows are matched against the original input, and duplicates within one document are kept.

    A null text has no words. Rows with the same id, including duplicate rows, are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are dropped. Empty input returns no rows.
    A task uses about 50 times `shard_bytes` (or the longest text) in memory, and never loads a whole bucket or group of
    duplicates. There is at most one bucket per 2 KB of shard size, so for a very large corpus use the largest shards
    the executors allow.
    """
    if not 1 <= window <= 10_000:
        raise SettingsError("A window has from 1 to 10,000 words.")
    text = make_valid_utf8(col("text").cast("string"))
    docs = docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    size = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
    n_shards, buckets, sections = plan_partitions(
        size, shard_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    search = _AnchorSearch(window, buckets, sections)

    shards = (
        docs.mapInArrow(_normalize_whitespace, "doc_id long, text binary, copies long")
        .withColumn(
            "address", pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "address")
        .groupBy("address")
    )

    def cogroup_shards(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = shards.cogroup(
            df.repartitionById(n_shards, "address").groupBy("address")
        )
        return cogrouped.applyInArrow(
            lambda rows, matches: func(_Shard(rows), matches), schema
        )

    probes = shards.applyInArrow(
        lambda rows: search.announce(_Shard(rows)), PROBES_SCHEMA
    )
    excerpts = cogroup_shards(
        search.probe(probes), search.excerpt, EXCERPT_BATCH_SCHEMA
    ).repartitionById(buckets, "bucket")
    sorted_df = excerpts.mapInArrow(
        _explode_excerpts, EXCERPT_SCHEMA
    ).sortWithinPartitions("hash", "first_id")
    deduped_df = cogroup_shards(
        sorted_df.mapInArrow(search.extend, SPAN_SCHEMA), _remove_spans, RESULT_SCHEMA
    )
    return deduped_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _normalize_whitespace(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Put exactly one space after each word, and collapse duplicate rows into a count to avoid shard skew."""
    for batch in slice_batches(batches, "text"):
        words, offsets = split_words(batch["text"])
        suffix = pc.if_else(np.diff(offsets) > 0, b" ", b"")
        texts = pc.binary_join_element_wise(join_words(words, offsets), suffix, b"")
        rows = pa.table({"doc_id": batch["doc_id"], "text": texts}).group_by(
            ["doc_id", "text"], use_threads=False
        )
        yield from rows.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        ).to_batches()


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids must be consecutive, starting at 0."""
    result = np.full(groups.max(initial=-1) + 1, NO_ID)
    np.minimum.at(result, groups, values)
    return result


def _word_bounds(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened bytes, the byte offsets of the words and the word offsets of the texts.

    Every word must be followed by one space.
    """
    data, text_offsets = flatten_bytes(texts)
    bounds = np.r_[0, np.flatnonzero(data == ord(" ")) + 1]
    return data, bounds, np.searchsorted(bounds, text_offsets)


class _Shard:
    """The concatenated words of a shard's documents, in a deterministic order independent of input row order."""

    def __init__(self, rows: pa.Table):
        self.address = rows["address"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.bounds, self.offsets = _word_bounds(
            self.rows["text"].combine_chunks()
        )
        self.ids = self.rows["doc_id"].fill_null(0).to_numpy()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rolling_hashes(self, n_words: int) -> np.ndarray:
        """Hash the `n_words` words starting at each position, using each word's length and first and last 8 bytes."""
        lengths = np.diff(self.bounds)
        padded = np.pad(self.data, 8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        hashes = (
            uint64_view[self.bounds[1:]] >> excess_bits
        ) * HASH_MULTIPLIER + lengths.view(np.uint64)
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER ^ uint64_view[
            self.bounds[:-1] + 8
        ] << excess_bits
        hashes ^= hashes >> 29
        ngram_hashes = np.zeros(max(len(hashes) - n_words + 1, 0), np.uint64)
        for shift in range(n_words):
            ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
            ngram_hashes *= HASH_MULTIPLIER
        return ngram_hashes

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        data = self.data.tobytes()
        spans = map(slice, self.bounds[starts].tolist(), self.bounds[stops].tolist())
        return pa.array(map(data.__getitem__, spans), pa.binary(), size=len(starts))


class _AnchorSearch:
    """Steps 1 to 4 of the algorithm in the module docstring, defined in execution order."""

    def __init__(self, window: int, buckets: int, sections: int = 1):
        self._window = window
        self._buckets = buckets
        self._sections = sections
        self._block = (window + 1) // 2
        self._reach = window - self._block

    def _anchors(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate anchor positions, their packed bucket and hash keys, and a mask of block starts."""
        word_counts = np.diff(shard.offsets)
        is_eligible = (word_counts >= self._window) & shard.rows[
            "doc_id"
        ].is_valid().to_numpy()
        counts = np.where(is_eligible, word_counts - self._block + 1, 0)
        positions = ranges(shard.offsets[:-1], counts)
        hashes = shard.rolling_hashes(self._block)[positions]
        return (
            positions,
            self._keys(hashes),
            (positions - np.repeat(shard.offsets[:-1], counts)) % self._block == 0,
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> KEY_BITS) * np.uint64(self._buckets) >> 64 - KEY_BITS
        local_keys = (hashes & (1 << KEY_BITS) - 1) * np.uint64(
            self._sections
        ) >> KEY_BITS - HASH_BITS
        return (buckets << KEY_BITS | local_keys).view(np.int64)

    def announce(self, shard: _Shard) -> pa.Table:
        _, keys, is_block = self._anchors(shard)
        tagged_keys = np.sort(keys << 1 | is_block)
        last_idx = np.flatnonzero(np.diff(tagged_keys >> 1, append=-1))
        keys = tagged_keys[last_idx] >> 1
        log_counts = np.frexp(np.diff(last_idx, prepend=-1) - 1)[1]
        hashes = (
            keys << 4 | np.minimum(log_counts, MANY) << 1 | tagged_keys[last_idx] & 1
        )
        buckets, counts = np.unique(keys >> KEY_BITS, return_counts=True)
        return pa.table(
            {
                "address": np.full(len(buckets), shard.address, np.int32),
                "bucket": buckets.astype(np.int32),
                "sections": list_array(
                    (keys >> HASH_BITS).astype(np.int8), lengths_to_offsets(counts)
                ),
                "hashes": list_array(
                    hashes.astype(np.int32), lengths_to_offsets(counts)
                ),
            }
        )

    def probe(self, probes: DataFrame) -> DataFrame:
        """Return each `key` that matches a block, the `address` of each shard containing it, and a `common` flag."""
        rows = probes.repartitionById(self._buckets, "bucket").select(
            "address",
            "bucket",
            inline(arrays_zip("sections", "hashes")).alias("section", "hash"),
        )
        section = shiftleft(col("section").cast("long").bitwiseAND(0xFF), HASH_BITS)
        key = (
            shiftleft(col("bucket").cast("long"), KEY_BITS)
            + section
            + shiftrightunsigned("hash", 4)
        )
        key_window = Window.partitionBy("key", "bucket")
        log_count = shiftright("hash", 1).bitwiseAND(MANY)
        count = get(
            lit([*(1 << exponent for exponent in range(MANY)), COMMON_ANCHOR]),
            log_count,
        )
        key_stats = rows.withColumn("key", key).select(
            "address",
            "key",
            F.max(col("hash").bitwiseAND(1)).over(key_window).alias("is_block"),
            F.sum(count).over(key_window).alias("occurrences"),
        )
        # A block always matches itself, so require more than one occurrence.
        hits = key_stats.filter((col("is_block") == 1) & (col("occurrences") > 1))
        return hits.select(
            "address", "key", (col("occurrences") >= COMMON_ANCHOR).alias("common")
        )

    def excerpt(self, shard: _Shard, hits: pa.Table) -> pa.Table:
        positions, keys, _ = self._anchors(shard)
        matches = pc.index_in(keys, value_set=hits["key"].combine_chunks())
        anchors = positions[np.flatnonzero(matches.is_valid())]
        hit_idx = matches.drop_null().to_numpy()
        doc_idx = shard.document_at(anchors)
        is_common = hits["common"].to_numpy()[hit_idx]
        starts = np.maximum(anchors - self._reach, shard.offsets[doc_idx])
        stops = np.minimum(anchors + self._window, shard.offsets[doc_idx + 1])

        window_starts = np.unique(
            ranges(starts[is_common], (stops - starts)[is_common] - self._window + 1)
        )
        window_texts = shard.passages(window_starts, window_starts + self._window)
        texts = pa.concat_arrays(
            [shard.passages(starts[~is_common], stops[~is_common]), window_texts]
        )
        keys = np.r_[
            hits["key"].to_numpy()[hit_idx[~is_common]],
            self._keys(xxh64(window_texts, 0)),
        ]
        before = np.r_[(anchors - starts)[~is_common], np.zeros_like(window_starts)]
        starts = np.r_[starts[~is_common], window_starts]

        text_ids = texts.dictionary_encode().indices.to_numpy()
        dedup_keys = ((keys >> KEY_BITS) * (self._reach + 1) + before) * len(
            texts
        ) + text_ids
        # A single window can have the same text as an anchor's excerpt but a different key, so keep them separate.
        dedup_keys = 2 * dedup_keys + (
            np.arange(len(texts)) >= len(texts) - len(window_texts)
        )
        order = np.lexsort([starts, dedup_keys])
        group_starts = np.flatnonzero(np.diff(dedup_keys[order], prepend=-1))
        first_idx = order[group_starts]
        position_offsets = np.r_[group_starts, len(order)]
        buckets, counts = np.unique(keys[first_idx] >> KEY_BITS, return_counts=True)
        offsets = lengths_to_offsets(counts)
        return pa.table(
            {
                "address": np.full(len(buckets), shard.address, np.int32),
                "bucket": buckets.astype(np.int32),
                "hash": list_array(keys[first_idx].astype(np.int32), offsets),
                "before": list_array(before[first_idx].astype(np.int16), offsets),
                "first_id": list_array(
                    shard.ids[shard.document_at(starts[first_idx])], offsets
                ),
                "counts": list_array(
                    np.diff(position_offsets).astype(np.int32), offsets
                ),
                "places": list_array(
                    starts[order].astype(np.int32), position_offsets[offsets]
                ),
                "lines": _compress_lines(texts.take(first_idx), offsets),
            }
        )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend sorted excerpts into duplicate spans.

        An anchor's earliest documents come first, so only its distinct excerpts are carried over between batches.
        """
        carryover = []
        for batch in slice_batches(batches, "text"):
            excerpts = pa.concat_batches([*carryover, batch])
            yield self._stretches(excerpts, len(excerpts) - len(batch))
            tail = excerpts.filter(pc.equal(excerpts["hash"], excerpts["hash"][-1]))
            text_ids = tail["text"].dictionary_encode().indices.to_numpy()
            carryover = [
                tail.take(
                    np.unique(
                        np.c_[text_ids, tail["before"].to_numpy()],
                        return_index=True,
                        axis=0,
                    )[1]
                )
            ]

    def _stretches(self, excerpts: pa.RecordBatch, n_processed: int) -> pa.RecordBatch:
        """Return the spans that may occur in an earlier document, skipping the first `n_processed` excerpts."""
        data, bounds, offsets = _word_bounds(excerpts["text"])
        before = excerpts["before"].to_numpy().astype(np.int64)
        doc_ids = excerpts["first_id"].to_numpy()

        # Column c holds the earliest document containing the window that extends c words to the right of the anchor.
        first_ids = np.full((len(excerpts), self._reach + 1), NO_ID)
        for column in range(self._reach + 1):
            starts = offsets[:-1] + before - self._reach + column
            in_bounds = np.flatnonzero(
                (starts >= offsets[:-1]) & (starts + self._window <= offsets[1:])
            )
            byte_offsets = bounds[
                np.c_[starts[in_bounds], starts[in_bounds] + self._window]
            ].ravel()
            window_texts = binary_array(data, np.r_[byte_offsets, len(data)]).take(
                np.arange(0, len(byte_offsets), 2)
            )
            text_ids = window_texts.dictionary_encode().indices.to_numpy()
            first_ids[in_bounds, column] = _min_per_group(text_ids, doc_ids[in_bounds])[
                text_ids
            ]

        run_starts = np.flatnonzero(
            np.c_[np.ones(len(excerpts), bool), first_ids[:, 1:] != first_ids[:, :-1]]
        )
        lengths = np.diff(run_starts, append=first_ids.size) + self._window - 1
        row, column = np.divmod(run_starts, self._reach + 1)
        first_ids = first_ids[row, column]
        counts = excerpts["places"].value_lengths().to_numpy()[row]
        candidates = np.flatnonzero(
            (row >= n_processed)
            & (first_ids < np.where(counts > 1, NO_ID, doc_ids[row]))
        )
        positions = excerpts["places"].take(row[candidates]).flatten().to_numpy()
        run_idx = np.repeat(candidates, counts[candidates])
        return pa.record_batch(
            {
                "address": excerpts["address"].take(row[run_idx]),
                "start": (
                    positions + before[row[run_idx]] - self._reach + column[run_idx]
                ).astype(np.int32),
                "length": lengths[run_idx].astype(np.int32),
                "first_id": first_ids[run_idx],
            }
        )


def _compress_lines(texts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress the texts between consecutive `offsets` into one value, replacing each trailing space with a newline."""
    data, bounds = flatten_bytes(texts)
    data, compress = data.copy(), zstandard.ZstdCompressor(level=1).compress
    data[bounds[1:] - 1] = ord("\n")
    return pa.array(
        [compress(data[low:high]) for low, high in pairwise(bounds[offsets])],
        pa.binary(),
    )


def _explode_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in slice_batches(batches, "lines"):
        data = np.frombuffer(
            bytearray().join(map(decompress, batch["lines"].to_pylist())), np.uint8
        )
        line_ends = np.flatnonzero(data == ord("\n"))
        data[line_ends] = ord(" ")
        yield pa.record_batch(
            {
                "address": np.repeat(
                    batch["address"].to_numpy(),
                    batch["hash"].value_lengths().to_numpy(),
                ),
                **{
                    name: batch[name].flatten()
                    for name in ("hash", "before", "first_id")
                },
                "places": list_array(
                    batch["places"].flatten(),
                    lengths_to_offsets(batch["counts"].flatten().to_numpy()),
                ),
                "text": binary_array(data, np.r_[0, line_ends + 1]),
            }
        )


def _remove_spans(shard: _Shard, stretches: pa.Table) -> pa.Table:
    starts, lengths, first_ids = (
        stretches[name].to_numpy() for name in ("start", "length", "first_id")
    )
    is_duplicate = first_ids < shard.ids[shard.document_at(starts)]
    n_starts, n_ends = (
        np.bincount(pos[is_duplicate], minlength=len(shard.bounds))
        for pos in (starts, starts + lengths)
    )
    return _drop_masked_words(shard, np.cumsum(n_starts - n_ends)[:-1] > 0)


def _drop_masked_words(shard: _Shard, is_removed: np.ndarray) -> pa.Table:
    """Build the result rows, dropping the words flagged in `is_removed`."""
    splits = np.union1d(shard.offsets, np.flatnonzero(np.diff(is_removed)) + 1)
    starts = splits[:-1][is_removed[splits[:-1]]]
    ends = splits[1:][is_removed[splits[:-1]]]
    doc_starts = shard.offsets[shard.document_at(starts)]
    span_offsets = np.searchsorted(starts, shard.offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    retained_segments = binary_array(shard.data, shard.bounds[splits]).filter(
        ~is_removed[splits[:-1]]
    )
    deduped_texts = join_words(
        retained_segments, np.searchsorted(splits, shard.offsets) - span_offsets, b""
    )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_words": np.diff(shard.offsets),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed": list_array(removed_spans, span_offsets),
            "text": pc.ascii_rtrim(deduped_texts.cast(pa.string()), " "),
            "copies": shard.rows["copies"],
        }
    )
