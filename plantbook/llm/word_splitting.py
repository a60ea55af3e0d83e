r"""Vectorised pre-tokenisation: split texts into the words within which byte-level BPE applies its merges.

The splits match the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`,
but are found by comparing the classes of adjacent characters, which avoids allocating a string per match.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantbook.llm.arrays import to_binary_array, flatten_binary, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form one word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Unicode's White_Space property.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = slice(0xD800, 0xE000)


def split_words(
    texts: pa.Array, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as bytes, and each text's offsets into them. Each special token is one word."""
    data, text_offsets = flatten_binary(texts)
    char_offsets = _character_bounds(data)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    special_starts, special_ends = np.searchsorted(
        char_offsets, _find_occurrences(data, text_offsets, special_tokens)
    ).T

    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
        special_starts
    ] = is_boundary[special_ends] = True
    is_start = _word_start_mask(code_points, is_boundary)
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    word_offsets = char_offsets[is_start]
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _character_bounds(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _find_occurrences(
    data: np.ndarray, text_offsets: np.ndarray, tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and end offsets of every occurrence of `tokens` within a text, preferring the longest match."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(text_offsets.tolist()) if tokens else ()
    return np.array(
        [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ],
        int,
    ).reshape(-1, 2)


def _word_start_mask(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word. No rule applies across a text or special token boundary."""
    char_classes = _code_point_classes()[code_points]
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, _character_bounds(data)).cast(pa.large_string())
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _NUMBER
    )
    char_classes[_WHITE_SPACE] = _SPACE
    return char_classes
