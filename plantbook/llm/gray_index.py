"""Hierarchical index for Hamming distance search over fingerprints in Gray code order (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share many bits. Each node stores the bits common to all fingerprints in its
subtree, excluding those already stored by an ancestor. A search therefore counts each differing bit once as it
descends, and prunes a subtree as soon as the accumulated distance exceeds the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4

# Number of (fingerprint, node) visits processed per batch, which bounds memory usage during a search.
_NODE_VISITS_PER_BATCH = 1 << 15


class _IndexLevel(NamedTuple):
    """The bit mask and bit values of each node at one level of the tree."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Index of distinct unsigned 64-bit fingerprints. Results are positions in the sorted `fingerprints` array."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        ones = self.fingerprints
        zeros = ~self.fingerprints
        common_bits = [_IndexLevel(ones | zeros, ones)]
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            ones = np.bitwise_and.reduceat(ones, group_starts)
            zeros = np.bitwise_and.reduceat(zeros, group_starts)
            common_bits.append(_IndexLevel(ones | zeros, ones))
        self._levels = [
            _IndexLevel(
                level.mask & ~np.repeat(parent_level.mask, _FAN_OUT)[: len(level.mask)],
                level.pattern,
            )
            for level, parent_level in pairwise(common_bits)
        ]
        self._levels.append(common_bits[-1])

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair within Hamming distance `max_distance` once, in batches of (lower, higher) positions."""
        queries = np.arange(len(self.fingerprints) - 1)
        stack = [
            (
                len(self._levels) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            mask, pattern = self._levels[height]
            distances = distances + np.bitwise_count(
                (self.fingerprints[queries] ^ pattern[nodes]) & mask[nodes]
            )
            candidates = np.flatnonzero(distances <= max_distance)
            if height == 0:
                yield queries[candidates], nodes[candidates]
                continue
            for start in range(0, len(candidates), _NODE_VISITS_PER_BATCH):
                batch = candidates[start : start + _NODE_VISITS_PER_BATCH]
                children = nodes[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)
                in_bounds = children < len(self._levels[height - 1].mask)
                ends_after_query = (children + 1) * _FAN_OUT ** (
                    height - 1
                ) - 1 > queries[batch, None]
                parent, child = np.nonzero(in_bounds & ends_after_query)
                stack.append(
                    (
                        height - 1,
                        queries[batch[parent]],
                        children[parent, child],
                        distances[batch[parent]],
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest position in its connected component, using union-find."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (is_disjoint := roots[left] != roots[right]).any():
                left = roots[left[is_disjoint]]
                right = roots[right[is_disjoint]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
        return roots
