"""Pure-Python reference implementations of Merkle roots and corrupt range detection for a single file."""

import hashlib
import itertools


def split_ranges(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def reference_merkle_root(content: bytes, size: int) -> str:
    level = [
        hashlib.sha256(chunk).digest() for chunk in split_ranges(content, size) or [b""]
    ]
    while len(level) > 1:
        pairs = itertools.batched(level, 2)
        level = [
            hashlib.sha256(b"".join(pair)).digest() if len(pair) == 2 else pair[0]
            for pair in pairs
        ]
    return level[0].hex()


def reference_corrupt_ranges(
    original: bytes, replica: bytes, size: int
) -> dict[int, int]:
    """Map the 1-based number of each corrupt range to its length in bytes in the original."""
    pairs = itertools.zip_longest(
        split_ranges(original, size), split_ranges(replica, size), fillvalue=b""
    )
    return {
        range_number: len(expected)
        for range_number, (expected, actual) in enumerate(pairs, 1)
        if expected != actual
    }
