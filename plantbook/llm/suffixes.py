"""Bounded-depth suffix arrays and their longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Every suffix must be at least that long.

    Returns the sort order and the LCP array: the length of each suffix's longest common prefix with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes.take(order, axis=0)
    is_mismatch = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    ordinals: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """Return the length of each suffix's longest match with a suffix that has a smaller ordinal.

    Lengths are capped at `depth`, and those below `min_length` become 0. In suffix order, the best match is the
    nearest preceding or following suffix with a smaller ordinal.
    """
    order, lcp = sort_suffixes(data, starts, depth)
    lcp[lcp < min_length] = 0
    ordinals = ordinals[order]
    left_lengths = _match_with_previous_smaller(ordinals, lcp)
    right_lengths = _match_with_previous_smaller(ordinals[::-1], np.roll(lcp[::-1], 1))[
        ::-1
    ]
    factors = np.empty(len(order), lcp.dtype)
    factors[order] = np.maximum(left_lengths, right_lengths)
    return factors


def _match_with_previous_smaller(ordinals: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum of `lcp` between each entry and the nearest preceding entry with a smaller ordinal.

    Uses vectorised pointer jumping: an entry whose target's ordinal is not smaller takes over that target's pointer.
    """
    match_lengths = lcp.copy()
    pointers = np.arange(-1, len(ordinals) - 1)
    active = np.flatnonzero(match_lengths)
    while len(active := active[ordinals[pointers[active]] >= ordinals[active]]):
        targets = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[targets]),
            pointers[targets],
        )
        active = active[match_lengths[active] > 0]
    return match_lengths
