"""A byte-level BPE vocabulary that encodes pre-tokens to ids by merge rank and decodes ids back to bytes."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from recorte.errors import SettingsError
from recorte.llm.batches import (
    TOKEN_IDS,
    flatten_bytes,
    join_words,
    list_array,
    lengths_to_offsets,
)

NO_MERGE = np.iinfo(np.int32).max
# Pre-tokens up to this size use the vectorized merge, which takes up to one iteration per byte of the longest one.
MAX_VECTORIZED_BYTES = 128


class Vocabulary:
    """BPE tokens and their ranks. A token's rank is also its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise SettingsError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] * len(self.tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE])
        self._ranks = dict(ranks)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` file with a base64 token and its rank on each line. Executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token by direct lookup, falling back to BPE merges. Pre-tokens must be non-empty."""
        direct_ids = pc.index_in(pieces, value_set=self.tokens)
        is_oov = direct_ids.is_null().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(pieces).to_numpy() > MAX_VECTORIZED_BYTES
        known_idx, short_idx, long_idx = map(
            np.flatnonzero, (~is_oov, is_oov & ~is_long, is_oov & is_long)
        )
        encoded = [
            list_array(direct_ids.drop_null(), np.arange(len(known_idx) + 1)),
            self._merge_side_by_side(pieces.take(short_idx)),
            pa.array(
                [
                    self._merge_by_heap(piece)
                    for piece in pieces.take(long_idx).to_pylist()
                ],
                TOKEN_IDS,
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([known_idx, short_idx, long_idx]))
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Concatenate the raw bytes of each list's tokens. Null for a null list, or one with a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        joined = join_words(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _merge_ranks(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(
                ids[positions] * len(self.tokens) + ids[positions + 1]
            )
        ]

    def _merge_side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Run vectorized BPE: each iteration applies every piece's lowest-ranked merge and removes finished pieces."""
        if not len(pieces):
            return pa.array([], TOKEN_IDS)
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        piece_idx = np.arange(len(pieces))
        ranks = np.empty(len(ids), np.int64)
        stale = np.ones(len(ids), bool)
        finished, finished_idx = [], []
        while len(piece_idx):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1], stale[offsets[1:] - 1] = NO_MERGE, False
            ranks[stale] = self._merge_ranks(ids, np.flatnonzero(stale))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished.append(
                list_array(
                    ids[~keep_mask].astype(np.int32),
                    lengths_to_offsets(lengths[~has_merge]),
                )
            )
            finished_idx.append(piece_idx[~has_merge])

            positions = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions], keep_mask[positions + 1] = ranks[positions], False
            stale = np.zeros(len(ids), bool)
            stale[positions] = stale[positions - 1] = True
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
            lengths = lengths[has_merge] - 1
            piece_idx = piece_idx[has_merge]
        return pa.concat_arrays(finished).take(np.argsort(np.concatenate(finished_idx)))

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Run BPE on one piece of any length in O(n log n), using a min-heap and a doubly linked list of tokens."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap = []

        def push_merge(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                middle = ends[start]
                if (rank := self._ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(piece)):
            push_merge(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, None, start
                push_merge(prev_starts[start])
                push_merge(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
