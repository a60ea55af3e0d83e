"""A BM25 inverted index that finds all items above their threshold by block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from math import inf
from operator import attrgetter

import numpy as np

from plantbook.llm.arrays import lengths_to_offsets, run_lengths, run_starts

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

_POSTINGS_PER_BLOCK = 32

# Scores are normalized by each item's threshold, so one cutoff applies to all items. It tolerates rounding error.
MIN_SCORE_RATIO = 1 - 1e-9


class Bm25Index:
    """Inverted index over items numbered from 0, each a non-empty array of terms.

    An item's threshold is the minimum score of a query that matches the terms at `min_matches` of its positions, so
    every such query retrieves the item.
    """

    def __init__(self, items: Sequence[np.ndarray], min_matches: np.ndarray):
        lengths = np.array([len(terms) for terms in items])
        terms, item_ids = np.concatenate(items), np.repeat(
            np.arange(len(items)), lengths
        )
        order = np.lexsort((item_ids, terms))
        terms, item_ids = terms[order], item_ids[order]
        postings = run_starts(terms, item_ids)
        term_freq = run_lengths(postings, len(terms))
        self._items = item_ids[postings]
        term_starts = run_starts(terms[postings])
        self._terms = terms[postings[term_starts]]
        self._bounds = np.append(term_starts, len(postings))

        doc_freq = np.diff(self._bounds)
        idf = np.repeat(
            np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5)), doc_freq
        )
        length_norm = _K1 * (1 - _B + _B * lengths[self._items] / lengths.mean())
        impact = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)

        position_scores = np.repeat(impact / term_freq, term_freq)
        score_order = np.lexsort((position_scores, item_ids))
        lowest_scoring = score_order[
            np.arange(len(item_ids))
            < np.repeat(lengths_to_offsets(lengths)[:-1] + min_matches, lengths)
        ]
        self.thresholds = np.bincount(
            item_ids[lowest_scoring], position_scores[lowest_scoring]
        )

        self._shares = impact / self.thresholds[self._items]
        self.ceilings = np.maximum.reduceat(self._shares, term_starts)
        block_starts = np.flatnonzero(
            (np.arange(len(postings)) - np.repeat(term_starts, doc_freq))
            % _POSTINGS_PER_BLOCK
            == 0
        )
        self._block_bounds = np.searchsorted(block_starts, self._bounds)
        self._block_ceilings = np.maximum.reduceat(self._shares, block_starts)
        self._block_ends = np.maximum.reduceat(self._items, block_starts)

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the `terms` found in the index, and their term IDs."""
        term_ids = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        positions = np.flatnonzero(self._terms[term_ids] == terms)
        return positions, term_ids[positions]

    def retrieve(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the ID and BM25 score of every item that reaches its threshold for the query's term IDs."""
        cursors = [self._cursor(term_id) for term_id in set(term_ids)]
        while True:
            cursors.sort(key=attrgetter("item"))
            # No item before the pivot appears in enough posting lists to reach the threshold.
            pivot_index = bisect_left(
                list(accumulate(cursor.ceiling for cursor in cursors)), MIN_SCORE_RATIO
            )
            if (
                pivot_index == len(cursors)
                or (pivot := cursors[pivot_index].item) == inf
            ):
                return
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxes, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in active_cursors)
            )
            if sum(block_maxes) < MIN_SCORE_RATIO:
                target = min(
                    [
                        min(block_ends) + 1,
                        *(cursor.item for cursor in cursors[len(active_cursors) :]),
                    ]
                )
            elif active_cursors[0].item < pivot:
                target = pivot
            else:
                target = pivot + 1
                if (
                    score_ratio := sum(cursor.share for cursor in active_cursors)
                ) >= MIN_SCORE_RATIO:
                    yield int(pivot), float(score_ratio * self.thresholds[pivot])
            for cursor in active_cursors:
                cursor.advance_to(target)

    def _cursor(self, term_id: int) -> "_Cursor":
        postings = slice(*self._bounds[term_id : term_id + 2])
        blocks = slice(*self._block_bounds[term_id : term_id + 2])
        block_metadata = self._block_ceilings[blocks], self._block_ends[blocks]
        return _Cursor(
            self._items[postings],
            self._shares[postings],
            self.ceilings[term_id],
            *block_metadata,
        )


class _Cursor:
    """Cursor over one term's posting list. `item` is infinity once the list is exhausted."""

    def __init__(
        self,
        items: np.ndarray,
        scores: np.ndarray,
        max_score: float,
        block_maxes: np.ndarray,
        block_ends: np.ndarray,
    ):
        self._items = items
        self._shares = scores
        self._block_ceilings = block_maxes
        self._block_ends = block_ends
        self._place = 0
        self.item = items[0]
        self.ceiling = max_score

    @property
    def share(self) -> float:
        return self._shares[self._place]

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the max normalized score and last item of the block covering `item`, without reading postings."""
        block = bisect_left(self._block_ends, item)
        return (
            (self._block_ceilings[block], self._block_ends[block])
            if block < len(self._block_ends)
            else (0.0, inf)
        )

    def advance_to(self, item: float) -> None:
        self._place = bisect_left(self._items, item, self._place)
        self.item = self._items[self._place] if self._place < len(self._items) else inf
