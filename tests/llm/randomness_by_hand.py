"""Per-token NumPy reference implementation of the randomness test battery and its p-value thresholds."""

import functools
import math
from string import ascii_uppercase

import numpy as np

from recorte.llm.randomness import (
    ENCODINGS,
    COMMON_NEXT_LETTERS,
    LETTER_ENCODINGS,
    P_VALUE_LEVELS,
    SYMBOL_CLASSES,
)


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(statistic: float, dof: int) -> float:
    return normal_tail(
        (math.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))
    )


def detect_alphabet(token: str) -> str | None:
    encodings = ENCODINGS if any(map(str.isdigit, token)) else LETTER_ENCODINGS
    candidates = [
        alphabet for alphabet in encodings.values() if set(token) <= set(alphabet)
    ]
    return candidates[0] if candidates and any(map(str.isalpha, token)) else None


def reference_test_battery(token: str, alphabet: str) -> list[float]:
    """Return p-values for class frequency, within-class frequency, runs, and serial correlation adjusted for runs."""

    def chi_squared(bins: list[set]) -> float:
        observed = np.array(
            [sum(symbol in symbols for symbol in token) for symbols in bins]
        )
        expected = np.array(
            [len(token) * len(symbols) / len(alphabet) for symbols in bins]
        )
        return ((observed - expected) ** 2 / expected).sum()

    all_classes = [
        symbols.swapcase() if alphabet == ascii_uppercase else symbols
        for symbols in SYMBOL_CLASSES
    ]
    classes = [
        members for symbols in all_classes if (members := set(symbols) & set(alphabet))
    ]
    chi2_between = chi_squared(classes)
    chi2_total = chi_squared([{symbol} for symbol in alphabet])
    centered = (
        np.array([alphabet.index(symbol) for symbol in token]) - (len(alphabet) - 1) / 2
    )
    products = centered[1:] * centered[:-1]
    variance = np.var(np.arange(len(alphabet)))
    runs_z, serial_z = (
        terms.sum() / math.sqrt(len(products))
        for terms in (np.sign(products), products / variance)
    )
    correlation = len(alphabet) ** 2 / 16 / variance
    return [
        chi_squared_tail(chi2_between, len(classes) - 1),
        chi_squared_tail(chi2_total - chi2_between, len(alphabet) - len(classes)),
        2 * normal_tail(abs(runs_z)),
        2
        * normal_tail(
            abs(serial_z - correlation * runs_z) / math.sqrt(1 - correlation**2)
        ),
    ]


def pair_score(one: str, other: str) -> int:
    is_continuation = (one.isalpha() and other.islower()) or (one + other).isdigit()
    is_plausible = one.islower() or (
        one.isupper() if other.islower() else one.isdigit()
    )
    return (
        is_continuation
        + is_plausible
        + (other.lower() in COMMON_NEXT_LETTERS.get(one.lower(), ""))
    )


@functools.cache
def pair_scores(alphabet: str) -> np.ndarray:
    return np.array(
        [[pair_score(first, second) for second in alphabet] for first in alphabet]
    )


def reference_spelling_p_value(token: str, alphabet: str) -> float:
    scores = pair_scores(alphabet)
    num_bigrams = len(token) - 1
    covariance = np.cov(scores.mean(axis=0), scores.mean(axis=1), bias=True)[0, 1]
    excess_score = sum(map(pair_score, token, token[1:])) - num_bigrams * scores.mean()
    return normal_tail(
        excess_score
        / math.sqrt(num_bigrams * scores.var() + 2 * (num_bigrams - 1) * covariance)
    )


def reference_p_value(token: str) -> float:
    alphabet = detect_alphabet(token)
    neg_log_p = -np.log(
        np.clip(reference_test_battery(token, alphabet), 1e-100, 1)
    ).sum()
    fisher_p_value = math.exp(-neg_log_p) * sum(
        neg_log_p**power / math.factorial(power) for power in range(4)
    )
    return (
        1 - (1 - min(fisher_p_value, reference_spelling_p_value(token, alphabet))) ** 2
    )


def reference_threshold(
    p_values: np.ndarray, false_discovery_rate: float, dismissal_rate: float
) -> float:
    tail_counts = {
        level: np.count_nonzero(p_values >= level) for level in P_VALUE_LEVELS
    }
    max_random = 2 * (tail_counts[0.5] + 1 + 2 * math.sqrt(tail_counts[0.5] + 1))
    if np.count_nonzero(p_values < 0.01) > tail_counts[0.2]:
        max_random = (tail_counts[0.2] + 1) / 0.8
    dismissal_levels = [
        p
        for p in P_VALUE_LEVELS
        if p * len(p_values) <= dismissal_rate * (len(p_values) - tail_counts[p])
    ]
    fdr_levels = [
        p
        for p in P_VALUE_LEVELS
        if max_random * (1 - p) >= (1 - false_discovery_rate) * tail_counts[p]
    ]
    return max(*dismissal_levels, min(fdr_levels))
