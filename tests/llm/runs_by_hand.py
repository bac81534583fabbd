"""Brute-force reference implementation of periodic run detection, checking every period at every position."""

import numpy as np


def reference_runs(
    words: list[str], min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return `(start, length, period)` for each run, sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(),
            lengths[is_long_enough].tolist(),
            strict=True,
        ):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    """Collapse each run by removing the words after its first period."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]
