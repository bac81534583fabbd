"""Split UTF-8 text into the pre-tokens that byte-level BPE encodes independently."""

import functools

import numpy as np
import tiktoken

# `find_pretoken_starts` is a vectorized implementation of this pattern over a batch of texts.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
# A pre-token boundary depends on at most three characters on either side, which fit within this many bytes.
CONTEXT_BYTES = 16

OTHER, LETTER, NUMBER, WHITE = range(4)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, derived from tiktoken so both use the same Unicode version."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        WHITE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[code_points(bytes(matcher.encode_ordinary(all_chars)).decode())] = (
            char_class
        )
    return classes


def find_pretoken_starts(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the starting byte position of each `SPLIT_PATTERN` match in the texts stored in `data` at `offsets`."""
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    chars = code_points(data.tobytes().decode())
    char_classes = classes[chars]
    is_whitespace = char_classes == WHITE
    is_text_start = np.zeros(len(char_offsets) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_start = is_text_start.copy()
    # A change of character class starts a pre-token, unless the preceding character is a space.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (chars[:-1] != ord(" "))
    # The last character of a whitespace run starts a new pre-token if non-whitespace follows in the same text.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[chars[matches + step] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return char_offsets[is_start[:-1]]
