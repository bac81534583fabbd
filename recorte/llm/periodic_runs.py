"""Detect and collapse periodic runs in text, such as the output of a generator stuck in a repetition loop.

In a text's self-similarity matrix, a repetition with period q is a diagonal of matches at lag q. Words are scanned left
to right. Each word's earlier occurrences extend the diagonals at their lags, and all other active diagonals end. A
diagonal that is long enough when it ends is reported as a run.

Checking every earlier occurrence would take quadratic time, on prose because of frequent words and far worse inside a
run. However, within a run of period q, the last c >= q words recur exactly q words earlier and no closer. Each word
therefore checks only its nearest earlier occurrence with the same last c words, for c = 1, 2, 4 and so on, and only if
the lag is in (c/2, c]. This finds every run, never starts a diagonal at a multiple of a period, and keeps at most
log2(n) diagonals active.
"""

import itertools
import operator
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when
from pyspark.sql.pandas.types import from_arrow_schema

from recorte.errors import SettingsError
from recorte.llm.batches import (
    join_words,
    list_array,
    lengths_to_offsets,
    slice_batches,
    split_words,
)

RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
COLLAPSED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(RUN_TYPE),
        "text": pa.binary(),
    }
)
SLICE_BYTES = 1 << 20
MATCHES_PER_BATCH = 1 << 16


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each document's periodic runs, returning `doc_id`, `n_words`, `n_dropped`, `runs` and remaining `text`.

    A run is a span of words with minimal `period` that cannot be extended in either direction, and whose `length` is at
    least `min_length` words and `min_repeats` periods. Runs are sorted by `start`, a zero-based word index, and then by
    period; they may overlap or be nested. A word is dropped if it lies after the first period of any run. Words are
    split on ASCII whitespace, and the remaining ones are joined with single spaces.

    Each input row is processed independently and produces one output row, including duplicates and rows with null ids,
    so empty input gives empty output. Null text is treated as empty. Other columns are ignored. No shuffle is needed.
    A text of n words takes O(n log^2 n) time in the worst case and about 100 bytes of task memory per word, regardless
    of its periods.
    """
    if min_repeats < 3:
        raise SettingsError("A run must hold its period at least three times.")
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    collapse = partial(
        _collapse_batches, min_length=min_length, min_repeats=min_repeats
    )
    return texts.mapInArrow(collapse, from_arrow_schema(COLLAPSED_SCHEMA)).withColumn(
        "text", col("text").cast("string")
    )


def most_repetitive_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repetitive)


def find_earlier_occurrences(symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (position, lag, matched context length) for each earlier occurrence of a symbol that may belong to a run.

    Results are ordered by position. Contexts are compared by prefix doubling: each gets a collision-free id derived
    from the ids of its two halves.
    """
    matches = [np.empty((3, 0), np.int32)]
    positions = np.arange(len(symbols))
    keys = symbols
    context_len = 1
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        is_repeat = keys[1:] == keys[:-1]
        lags = np.diff(positions)
        match_idx = np.flatnonzero(
            is_repeat & (lags <= context_len) & (2 * lags > context_len)
        )
        matches.append(
            np.array(
                [
                    positions[match_idx + 1],
                    lags[match_idx],
                    np.full(len(match_idx), context_len),
                ],
                np.int32,
            )
        )

        # A unique context cannot be part of a longer repeated one, so it keeps id 0.
        is_duplicated = np.append(is_repeat, False) | np.append(False, is_repeat)
        context_ids = np.zeros(len(symbols), np.int32)
        context_ids[positions[is_duplicated]] = np.cumsum(np.append(True, ~is_repeat))[
            is_duplicated
        ]
        positions = (
            np.flatnonzero(
                np.logical_and(context_ids[context_len:], context_ids[:-context_len])
            )
            + context_len
        )
        keys = (
            context_ids[positions].astype(np.int64) << 32
            | context_ids[positions - context_len]
        )
        context_len *= 2

    all_matches = np.hstack(matches)
    order = np.argsort(all_matches[0], kind="stable")
    for start in range(0, len(order), MATCHES_PER_BATCH):
        yield from zip(
            *all_matches[:, order[start : start + MATCHES_PER_BATCH]].tolist(),
            strict=True,
        )


def find_periodic_runs(
    occurrences: Iterable[tuple[int, int, int]], min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each run's (start, length, period) as its diagonal ends, given the output of `find_earlier_occurrences`."""
    active: dict[int, int] = {}
    stop = 0
    by_position = itertools.groupby(occurrences, operator.itemgetter(0))
    for position, matches in itertools.chain(by_position, [(-1, ())]):
        extendable = active if position == stop else {}
        extended = {
            lag: extendable.pop(lag, context_len - 1) + 1
            for _, lag, context_len in matches
        }
        for lag, match_len in active.items():
            if (length := match_len + lag) >= max(min_length, min_repeats * lag):
                yield stop - length, length, lag
        active, stop = extended, position + 1


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        words, offsets = split_words(batch["text"])
        # Include the document index in each symbol so that no diagonal crosses a document boundary.
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        symbols = doc_idx << 32 | words.dictionary_encode().indices.to_numpy()
        runs = sorted(
            find_periodic_runs(
                find_earlier_occurrences(symbols), min_length, min_repeats
            ),
            key=_run_sort_key,
        )
        start, length, period = np.array(runs, np.int64).reshape(-1, 3).T

        drop_starts, drop_ends = (
            np.bincount(edge, minlength=len(words) + 1)
            for edge in (start + period, start + length)
        )
        is_kept = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        kept_offsets = lengths_to_offsets(is_kept)[offsets]
        run_offsets = np.searchsorted(start, offsets)
        start_in_doc = start - np.repeat(offsets[:-1], np.diff(run_offsets))
        yield pa.record_batch(
            [
                batch["doc_id"],
                np.diff(offsets),
                np.diff(offsets - kept_offsets),
                list_array(
                    pa.StructArray.from_arrays(
                        [start_in_doc, length, period], fields=RUN_TYPE
                    ),
                    run_offsets,
                ),
                join_words(words.filter(is_kept), kept_offsets),
            ],
            COLLAPSED_SCHEMA,
        )


def _run_sort_key(run: tuple[int, int, int]) -> tuple[int, int]:
    return run[0], run[2]
