"""Semi-joins that filter a large table at scan time, even when there are too many keys to broadcast.

A split-block Bloom filter (Putze, Sanders and Singler, 2007), stored as a table, is broadcast instead. Each key hashes
to one row (block) and sets one bit in each of that row's words. The filter is therefore built with an aggregation and
probed with a join, both in generated code, and its size is bounded regardless of the number of keys.

At the maximum size, additional keys would quickly saturate the filter. Each key then uses only a lane of four, two or
one of its block's words, whichever minimizes the false positive rate. If that rate is too high, no filter is built.
"""

import functools
import math
import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from recorte.frames import column, all_not_null
from recorte.functions.bits import bit_mask
from recorte.operators.skew import hot_key_condition, salted_join
from recorte.workspace import is_broadcastable, materialize

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the filter at 32 MB, reached at 17 million keys. False positives are 3% at 34 million keys and 16% at 67 million.
MAX_BLOCKS = 1 << 19
# Above this false positive rate, building and probing the filter costs more than it saves.
MAX_PASS_RATE = 0.6


class Shape(NamedTuple):
    """Bloom filter dimensions: the number of `blocks`, and the number of `words` in which each key sets a bit."""

    blocks: int
    words: int

    @classmethod
    def best_for(cls, count: int) -> "Shape":
        """Size a filter for `count` keys, choosing the word count with the lowest false positive rate."""
        blocks = min(
            math.ceil(count * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)) or 1, MAX_BLOCKS
        )
        shapes = [
            cls(blocks, words)
            for words in range(WORDS_PER_BLOCK, 0, -1)
            if WORDS_PER_BLOCK % words == 0
        ]
        return min(shapes, key=lambda shape: shape.passing(count))

    @property
    def lanes(self) -> int:
        """The number of lanes per block."""
        return WORDS_PER_BLOCK // self.words

    def passing(self, count: int) -> float:
        """Estimate the false positive rate for `count` keys, assuming a Poisson-distributed number of keys per lane."""
        keys_per_lane = count / (self.blocks * self.lanes)
        unset_probs = [
            math.exp(keys_per_lane * ((63 / 64) ** bits - 1))
            for bits in range(self.words + 1)
        ]
        return sum(
            (-1) ** bits * math.comb(self.words, bits) * prob
            for bits, prob in enumerate(unset_probs)
        )


class BloomFilter:
    """A Bloom filter over the `key` columns of `keys`.

    `count` is the approximate number of distinct keys. It affects the false positive rate, not correctness.
    """

    def __init__(self, keys: DataFrame, key: Sequence[str], count: int):
        self._key = key
        self._types = keys.select(*key).dtypes
        shape = Shape.best_for(count)
        digest = xxhash64(*key)
        self._block = pmod(xxhash64(digest), lit(shape.blocks))
        self._masks = {
            f"_word_{word}": _bit_mask(digest, word, shape)
            for word in range(WORDS_PER_BLOCK)
        }
        self._words = None
        if shape.passing(count) <= MAX_PASS_RATE:
            word_aggs = [bit_or(mask).alias(name) for name, mask in self._masks.items()]
            self._words = materialize(
                keys.filter(all_not_null(*key))
                .groupBy(self._block.alias("_block"))
                .agg(*word_aggs)
            )

    def reduce(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those that may match a key, without a shuffle. There are no false negatives.

        Return `rows` unchanged if there were too many keys to build a filter, or if the key types differ, since equal
        values of different types hash differently.
        """
        if self._words is None or rows.select(*self._key).dtypes != self._types:
            return rows
        bit_checks = (
            bitwise_not(name).bitwiseAND(mask) == 0
            for name, mask in self._masks.items()
        )
        may_match = functools.reduce(
            operator.and_, bit_checks, self._block == col("_block")
        )
        return rows.filter(all_not_null(*self._key)).join(
            broadcast(self._words), may_match, "left_semi"
        )


def _bit_mask(digest: Column, word: int, shape: Shape) -> Column:
    """Return the bit mask a key sets in the given word of its block, or 0 if the word is in another lane."""
    bit = bit_mask(_extract_six_bits(digest, word))
    if shape.lanes == 1:
        return bit
    return when(
        _extract_six_bits(digest, WORDS_PER_BLOCK) % shape.lanes == word // shape.words,
        bit,
    ).otherwise(0)


def _extract_six_bits(digest: Column, group: int) -> Column:
    return shiftrightunsigned(digest, 6 * group).bitwiseAND(63).cast("int")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`. Duplicate rows are preserved and nulls never match.

    Only rows that pass a Bloom filter of the keys are shuffled for the exact join, which salts hot keys.
    `keys` is read several times, so pass a materialized table.
    """
    join_key = keys.columns
    candidates = BloomFilter(keys, join_key, keys.count()).reduce(rows)
    matched = salted_join(
        candidates,
        keys.hint("shuffle_merge"),
        join_key,
        "left_semi",
        hot_key_condition(candidates, join_key),
    )
    return matched.select(*map(column, rows.columns))


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join by broadcasting `keys` if it is small enough, avoiding a shuffle; otherwise use `bloom_semi_join`."""
    if not is_broadcastable(keys):
        return bloom_semi_join(rows, keys)
    return rows.join(broadcast(keys), keys.columns, "left_semi").select(
        *map(column, rows.columns)
    )
