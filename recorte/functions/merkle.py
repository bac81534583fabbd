"""Column expressions for computing SHA-256 digests of byte ranges and their Merkle root."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)


def _bind_value(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate `fn(value)`, binding `value` once. A lambda referencing a binary column directly copies it per call."""
    return transform(array(value), fn)[0]


def cut(content: Column, size: int) -> Column:
    """Split a binary value into chunks of `size` bytes. The last may be shorter; empty input gives an empty array."""

    def split_chunks(data: Column) -> Column:
        starts = when(
            length(data) > 0, sequence(lit(1), length(data), lit(size))
        ).otherwise(array())
        return transform(starts, lambda start: substring(data, start, lit(size)))

    return _bind_value(content, split_chunks)


def joined(chunks: Column) -> Column:
    """Concatenate an array of binary values. Casting between binary and string preserves the bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def digest(content: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(content, 256))


def merkle_root(digests: Column) -> Column:
    """Compute the Merkle root by hashing adjacent pairs, left to right, until one digest remains.

    An unpaired last node is promoted unchanged. The root can therefore be computed from the roots of aligned blocks of
    any power-of-two size, so one tree can be split across tasks. An empty array gives the digest of empty bytes.
    """

    def hash_pairs(level: Column, _: Column) -> Column:
        left_indices = sequence(lit(0), F.size(level) - 1, lit(2))
        return transform(
            left_indices,
            lambda i: coalesce(digest(concat(level[i], get(level, i + 1))), level[i]),
        )

    root = aggregate(
        sequence(lit(0), floor(log2(F.size(digests)))), digests, hash_pairs
    )[0]
    return when(F.size(digests) > 0, root).otherwise(digest(lit(b"")))
