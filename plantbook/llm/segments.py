"""Split a block of documents into segments, keyed so that identical substrings across a corpus share a bucket.

A window is a substring of the minimum duplicate length. Its anchor is the smallest hash among its substrings of about
half that length (a minimizer), so it depends only on the window's content. Consecutive windows usually share an
anchor. Such a run of windows forms a segment, which is shuffled as one string instead of many overlapping ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_by_size,
)

WORD_BYTES = 8
TAG_BITS = 32

# Hash and copy this many bytes at a time, so that the working set fits in the CPU cache.
_CHUNK_SIZE = 1 << 15

# Maximum windows per segment. Only text that repeats a short byte pattern keeps the same anchor for this long.
_MAX_SEGMENT_LENGTH = 1 << 12

# The golden-ratio and SplitMix64 multipliers.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_COMBINE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Segments:
    """Runs of windows in a block, each with a start offset, a window count and a key.

    A key holds the bucket id in its upper 32 bits and a tag that distinguishes anchors in its lower 32 bits.
    """

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Segments":
        return Segments(self.start[index], self.windows[index], self.key[index])


class DocumentBlock:
    """Documents (doc_id, text as bytes) concatenated in doc_id order. The layout is independent of input order."""

    def __init__(self, documents: pa.Table, window: int, num_buckets: int):
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.data, self.bounds = flatten_binary(self.documents["text"])
        self.window, self._buckets = window, num_buckets
        self._ids = (
            self.documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        )

        segments = self._cut()
        first_indices = self.first_copies(segments)
        is_first = first_indices == np.arange(len(first_indices))
        # Search for each distinct segment once per block. Duplicates derive their result from the first occurrence.
        self.originals = segments[is_first]
        self.copies = segments[~is_first]
        self.copied_from = segments.start[first_indices[~is_first]]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row in `documents` that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the doc_id at each position, with null mapped to the maximum int64 value."""
        return self._ids[self.row_at(positions)]

    def texts(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the segments and their boundary offsets."""
        lengths = segments.windows + self.window - 1
        chunks = [
            self.data[concat_ranges(segments.start[chunk], lengths[chunk])]
            for chunk in slice_by_size(lengths, _CHUNK_SIZE)
        ]
        return np.concatenate([self.data[:0], *chunks]), lengths_to_offsets(lengths)

    def first_copies(self, segments: Segments) -> np.ndarray:
        """For each segment, return the index of the first segment with identical bytes, which may be itself."""
        first_indices = np.arange(len(segments.key))
        order = np.argsort(segments.key)
        key_counts = run_lengths(run_starts(segments.key[order]), len(order))
        candidates = np.sort(order[np.repeat(key_counts > 1, key_counts)])
        text_codes = pc.dictionary_encode(
            to_binary_array(*self.texts(segments[candidates]))
        ).indices.to_numpy()
        first_indices[candidates] = candidates[
            np.unique(text_codes, return_index=True)[1][text_codes]
        ]
        return first_indices

    def single_windows(self, segments: Segments) -> Segments:
        """Explode segments into one segment per window, keyed by a hash of the full window instead of its anchor."""
        starts = concat_ranges(segments.start, segments.windows)
        words = _words(self.data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _word_offsets(self.window):
            hashes = hashes * _COMBINE + _mix_hash(words[starts + offset])
        return Segments(starts, np.ones_like(starts), self._keys(hashes))

    def _cut(self) -> Segments:
        num_windows = max(len(self.data) - self.window + 1, 0)
        # A window starting at or after its document's tail start would cross into the next document.
        tail_starts = np.maximum(self.bounds[1:] - self.window + 1, self.bounds[:-1])
        is_start = np.zeros(len(self.data) + 1, bool)
        is_start[self.bounds] = is_start[tail_starts] = is_start[
            ::_MAX_SEGMENT_LENGTH
        ] = True

        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, num_windows, _CHUNK_SIZE):
            chunk_anchors = _compute_anchors(
                self.data[chunk_start : chunk_start + _CHUNK_SIZE + self.window - 1],
                self.window,
            )
            chunk_is_start = is_start[chunk_start : chunk_start + len(chunk_anchors)]
            chunk_is_start[1:] |= chunk_anchors[1:] != chunk_anchors[:-1]
            anchors.append(chunk_anchors[chunk_is_start])
        starts = np.flatnonzero(is_start[:num_windows])
        segments = Segments(
            starts,
            run_lengths(starts, num_windows),
            self._keys(np.concatenate(anchors)),
        )
        return segments[starts < tail_starts[self.row_at(starts)]]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        high_bits, tag = np.divmod(_mix_hash(hashes), np.uint64(1 << TAG_BITS))
        return (high_bits % np.uint64(self._buckets) << np.uint64(TAG_BITS) | tag).view(
            np.int64
        )


def _words(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _SCATTER
    return mixed ^ (mixed >> np.uint64(29))


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (minimizer) of every window fully contained in `data`."""
    ngram_bytes = max(window // 2 // WORD_BYTES, 1) * WORD_BYTES
    words = _mix_hash(_words(data))
    min_hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in _word_offsets(ngram_bytes):
        min_hashes = min_hashes * _COMBINE + words[offset : offset + len(min_hashes)]
    ngrams_covered = 1
    ngrams_per_window = window - ngram_bytes + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered = ngrams_covered + step
    return min_hashes
