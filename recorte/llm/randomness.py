"""Column expressions that test whether a token was sampled uniformly at random from its encoding's alphabet."""

import math
import re
from statistics import fmean
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
    position,
    regexp_count,
    sequence,
    signum,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_element_at,
    when,
)

from recorte.llm.expressions import let, total

# Alphabets used to encode keys, smallest first. Each alphabet is sorted by code point.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}
# Tokens without digits use separate alphabets, so words and names do not raise the thresholds of other encodings.
LETTER_ENCODINGS = {
    "lower letters": ascii_lowercase,
    "upper letters": ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base64 letters": "+/" + ascii_uppercase + ascii_lowercase,
    "base64url letters": "-" + ascii_uppercase + "_" + ascii_lowercase,
}
# Maps each letter to the letters that commonly follow it in Western European languages.
COMMON_NEXT_LETTERS = dict(entry.split(":") for entry in """
        a:cdilmnrstu b:aeo c:aehiot d:aeio e:acdeilmnrstu f:eio g:ae h:aeiot i:acdelmnost k:e l:aeilo m:aeio
        n:acdegiost o:cdflmnrstu p:aeor q:u r:aeiost s:acehiostu t:aehiorstu u:aeilmnrst v:aei w:aei
    """.split())
# Three kinds of bigrams that are frequent in words and identifiers: common letter pairs, pairs that continue a word or
# number, and all pairs that can occur when capitalised words and numbers are concatenated.
WORD_BIGRAM_PATTERNS = [
    "(?i)"
    + "|".join(
        f"{letter}(?=[{next_letters}])"
        for letter, next_letters in COMMON_NEXT_LETTERS.items()
    ),
    "[A-Za-z](?=[a-z])|[0-9](?=[0-9])",
    "[a-z](?=.)|[A-Z](?=[a-z])|[0-9](?=[^a-z])",
]
# Per-symbol counts are uninformative for short tokens, but words and names are heavily skewed across these classes.
SYMBOL_CLASSES = [digits, ascii_uppercase, "aeiou", "bcdfghjklmnpqrstvwxyz", "+/-_"]
# Candidate p-value thresholds.
P_VALUE_LEVELS = [
    0.0,
    1e-12,
    1e-9,
    1e-6,
    1e-5,
    1e-4,
    3e-4,
    0.001,
    0.003,
    0.01,
    0.02,
    0.05,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
]
IMPLAUSIBLE, PLAUSIBLE = 0.01, 0.2


def detect_encoding(token: Column) -> Column:
    """Return the smallest encoding that fits a token, or null if none fits or it has no letters (numbers, dividers)."""

    def first_match(encodings: dict[str, str]) -> Column:
        return coalesce(
            *(
                when(token.rlike(rf"\A[{alphabet}]+\z"), name)
                for name, alphabet in encodings.items()
            )
        )

    encoding = when(token.rlike("[0-9]"), first_match(ENCODINGS)).otherwise(
        first_match(LETTER_ENCODINGS)
    )
    return when(token.rlike("[A-Za-z]"), encoding)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) within 1% relative error, even in the far tail (Borjesson and Sundberg, 1979)."""

    def survival_function(z: Column) -> Column:
        tail_prob = exp(-z * z / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, survival_function)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _chi_squared_statistic(token: Column, alphabet: Column, bins: Column) -> Column:
    """Compute a token's chi-squared statistic for uniformity over `bins`, each a string of alphabet symbols."""
    length = octet_length(token)

    def bin_term(symbols: Column) -> Column:
        expected = length * (F.length(symbols) / F.length(alphabet))
        return (
            F.pow(
                length
                - octet_length(call_function("translate", token, symbols, lit(""))),
                2,
            )
            / expected
        )

    return total(bins, bin_term) - length


def _uniformity_p_values(token: Column, alphabet: Column) -> Column:
    """Return the p-values of the chi-squared uniformity tests between and within symbol classes."""
    symbols = split(alphabet, "")
    # An uppercase-only alphabet would form a single class, so split it into uppercase vowels and consonants instead.
    swapped_classes = lit([symbol_class.swapcase() for symbol_class in SYMBOL_CLASSES])
    symbol_classes = when(alphabet == ascii_uppercase, swapped_classes).otherwise(
        lit(SYMBOL_CLASSES)
    )
    class_members = transform(
        symbol_classes, lambda chars: array_intersect(split(chars, ""), symbols)
    )
    class_bins = transform(class_members, lambda members: array_join(members, ""))
    overall_stat = _chi_squared_statistic(token, alphabet, symbols)

    def compute_p_values(classes: Column) -> Column:
        return let(
            _chi_squared_statistic(token, alphabet, classes),
            lambda between_stat: array(
                _chi_squared_tail(between_stat, size(classes) - 1),
                _chi_squared_tail(
                    overall_stat - between_stat, F.length(alphabet) - size(classes)
                ),
            ),
        )

    return let(array_remove(class_bins, ""), compute_p_values)


def _independence_p_values(token: Column, alphabet: Column) -> Column:
    """Return the p-values of a runs test about the alphabet's median and of the residual serial correlation."""
    alphabet_size = F.length(alphabet)
    num_bigrams = octet_length(token) - 1
    variance = (alphabet_size * alphabet_size - 1) / 12

    def lag_products(token_bytes: Column) -> Column:
        def centred_rank(pos: Column) -> Column:
            return (
                position(substring(token_bytes, pos, lit(1)).cast("string"), alphabet)
                - (alphabet_size + 1) / 2
            )

        return transform(
            sequence(lit(1), num_bigrams),
            lambda pos: centred_rank(pos) * centred_rank(pos + 1),
        )

    def compute_p_values(products: Column) -> Column:
        # A negative product ends a run.
        runs_z = total(products, signum) / sqrt(num_bigrams)
        serial_z = (
            total(products, lambda product: product) / variance / sqrt(num_bigrams)
        )
        correlation = alphabet_size * alphabet_size / 16 / variance
        residual_z = (serial_z - correlation * runs_z) / sqrt(
            1 - correlation * correlation
        )
        return array(
            2 * _normal_tail(F.abs(runs_z)), 2 * _normal_tail(F.abs(residual_z))
        )

    return let(let(token.cast("binary"), lag_products), compute_p_values)


def randomness_p_values(token: Column, encoding: Column) -> Column:
    """Return p-values of four nearly independent tests: class and symbol uniformity, runs and serial correlation."""
    alphabets = create_map(
        *(lit(item) for pair in (ENCODINGS | LETTER_ENCODINGS).items() for item in pair)
    )
    return let(
        alphabets[encoding],
        lambda alphabet: concat(
            _uniformity_p_values(token, alphabet),
            _independence_p_values(token, alphabet),
        ),
    )


def fisher_combined_p_value(p_values: Column) -> Column:
    """Combine four p-values with Fisher's method. The result is uniform for random tokens and near 0 for others."""
    neg_log_sum = total(
        p_values, lambda p: -log(least(greatest(p, lit(1e-100)), lit(1.0)))
    )
    return let(neg_log_sum, lambda x: exp(-x) * (1 + x + x * x / 2 + x * x * x / 6))


def _bigram_moments(alphabet: str) -> list[float]:
    """Return the mean, variance and lag-1 autocovariance of a random bigram's `WORD_BIGRAM_PATTERNS` match count."""
    patterns = list(map(re.compile, WORD_BIGRAM_PATTERNS))
    scores = [
        [
            sum(bool(pattern.match(first + second)) for pattern in patterns)
            for second in alphabet
        ]
        for first in alphabet
    ]
    row_means, col_means = (
        list(map(fmean, matrix)) for matrix in (scores, zip(*scores, strict=True))
    )
    mean = fmean(row_means)
    mean_square = fmean(score * score for row in scores for score in row)
    return [
        mean,
        mean_square - mean**2,
        math.sumprod(col_means, row_means) / len(alphabet) - mean**2,
    ]


def _bigram_p_value(token: Column, encoding: Column) -> Column:
    """Return the upper-tail p-value of the number of `WORD_BIGRAM_PATTERNS` matches in a token."""
    entries = [
        (name, _bigram_moments(alphabet))
        for name, alphabet in (ENCODINGS | LETTER_ENCODINGS).items()
    ]
    num_bigrams = octet_length(token) - 1

    def z_test(moments: Column) -> Column:
        excess = (
            sum(regexp_count(token, lit(pattern)) for pattern in WORD_BIGRAM_PATTERNS)
            - num_bigrams * moments[0]
        )
        return _normal_tail(
            excess / sqrt(num_bigrams * moments[1] + 2 * (num_bigrams - 1) * moments[2])
        )

    return let(
        try_element_at(
            create_map(*(lit(item) for entry in entries for item in entry)), encoding
        ),
        z_test,
    )


def p_value(token: Column, encoding: Column) -> Column:
    """Return a token's overall p-value, which is approximately uniform for random tokens.

    The four randomness tests alone cannot distinguish twenty random symbols from a long word or identifier, so a
    bigram test is also applied. The smaller p-value is used, with a correction for two comparisons (Sidak, 1967).
    """
    min_p_value = least(
        fisher_combined_p_value(randomness_p_values(token, encoding)),
        _bigram_p_value(token, encoding),
    )
    return let(min_p_value, lambda p: p * (2 - p))


def compute_thresholds(
    scored_tokens: DataFrame, false_discovery_rate: float, dismissal_rate: float
) -> DataFrame:
    """Compute each `stratum`'s threshold, `cut`: the minimum `p_value` at which a token is classified as random.

    A Benjamini-Hochberg step first rejects clearly non-random tokens, such that only `dismissal_rate` of the rejected
    tokens are actually random. Since random tokens have uniform p-values, the count above 0.5 then gives an upper
    bound on their number (Storey, 2002). The threshold is raised until that bound accounts for all but
    `false_discovery_rate` of the tokens above it. It is therefore higher in strata where the tests have low power, as
    with short tokens, or where many non-random tokens look random.

    The bound includes a margin for sampling error, which could admit many false positives. So when tokens below
    `IMPLAUSIBLE` outnumber those at or above `PLAUSIBLE`, the number of random tokens is instead estimated from the
    latter, with no margin.
    """
    counts_above = [count_if(col("p_value") >= level) for level in P_VALUE_LEVELS]
    total_count = counts_above[0]
    upper_half_count = counts_above[-1] + 1
    plausible_count = counts_above[P_VALUE_LEVELS.index(PLAUSIBLE)]
    is_mostly_non_random = (
        total_count - counts_above[P_VALUE_LEVELS.index(IMPLAUSIBLE)] > plausible_count
    )
    upper_bound = 2 * (upper_half_count + 2 * sqrt(upper_half_count))
    max_random_count = when(
        is_mostly_non_random, (plausible_count + 1) / (1 - PLAUSIBLE)
    ).otherwise(upper_bound)
    rejection_levels, fdr_levels = [], []
    for level, count in zip(P_VALUE_LEVELS, counts_above, strict=True):
        rejection_levels.append(
            when(level * total_count <= dismissal_rate * (total_count - count), level)
        )
        fdr_levels.append(
            when(
                max_random_count * (1 - level) >= (1 - false_discovery_rate) * count,
                level,
            )
        )
    return scored_tokens.groupBy("stratum").agg(
        greatest(*rejection_levels, least(*fdr_levels)).alias("cut")
    )
