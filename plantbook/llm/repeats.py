"""Exact substring deduplication across documents, using suffix arrays and longest previous factors.

A corpus-wide suffix array would not fit in memory and is unnecessary: suffixes that share their first window have the
same anchor (see `segments`), so the array can be partitioned into independent buckets. Documents are shuffled once,
into blocks of a few megabytes, and later steps reuse that shuffle output.

1. Blocks send their anchors to buckets, which return those that occur more than once. Other suffixes cannot match.
2. Blocks send each distinct segment with a shared anchor to its bucket, so even a passage found in a third of all
   documents is sent only once per block. Anchors that are still hot keys are repartitioned by window to avoid skew.
3. Buckets sort their suffixes and return those whose longest previous factor covers a full window.
4. Blocks remove the matched windows.

Data exchanged between a block and a bucket is packed into a single row of arrays.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from plantbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    run_lengths,
    run_starts,
    slice_by_size,
)
from plantbook.llm.segments import TAG_BITS, WORD_BYTES, DocumentBlock, Segments
from plantbook.llm.suffixes import longest_previous_factors
from plantbook.llm.tasks import Result, map_groups, map_cogroups, to_utf8_bytes
from plantbook.operators.relational import summarize
from plantbook.sources.scratch import materialize

MIN_BYTES = 50

_LOAD_REPORTS_SCHEMA = "bucket int, block int, tag array<int>, load array<int>"
_HOT_KEY_FLAGS_SCHEMA = "block int, bucket int, tag array<int>, is_hot array<boolean>"
_SEGMENTS_SCHEMA = (
    "bucket int, block int, start array<int>, windows array<smallint>, doc_id array<bigint>, lane array<tinyint>, "
    "texts binary"
)
_MATCHES_SCHEMA = "block int, start array<int>, windows array<smallint>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, length: bigint>>, kept binary"

# Each segment adds one unit to its anchor's load per this many windows, rounded up.
_WINDOWS_PER_LOAD = 32

# Each bucket is sorted in this many independent lanes (sub-partitions), each small enough to fit in the CPU cache.
_LANES = 127

# Split even a small corpus into this many blocks to use all cores, subject to the minimum block size.
_MIN_BLOCKS = 64
_MIN_BLOCK_BYTES = 1 << 18

_SINGLE_WINDOWS_PER_BATCH = 1 << 18


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
    hot_load: int = 20_000,
) -> DataFrame:
    """Find every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller doc_id.

    Returns per row: doc_id, n_bytes, the maximal removed `spans` (zero-based start, length), the `kept` bytes, and
    `source`, a struct of all input columns except text. Texts are compared as UTF-8 bytes, with null treated as empty.
    Substrings are matched against the original input and never cross document boundaries. Duplicates within a
    document, or between rows with the same doc_id, are kept; a null doc_id sorts last. With `whole_characters`,
    partially covered characters are kept.

    `block_bytes` (the amount of text a task holds at once) and `hot_load` (the segment count at which an anchor's
    windows are redistributed across all buckets) are tuning parameters and do not affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"a repeat must be at least {WORD_BYTES} bytes long")
    source = documents.select(
        col("doc_id").cast("long"),
        to_utf8_bytes("text"),
        struct("*").dropFields("text"),
    )
    source = source.toDF("doc_id", "text", "source")
    blocks, num_blocks = partition_into_blocks(source, block_bytes)
    search = _DuplicateSpanSearch(min_bytes, num_blocks, hot_load, whole_characters)

    load_reports = map_groups(
        blocks, ["block"], search.report_anchors, _LOAD_REPORTS_SCHEMA
    )
    shared_anchors = map_groups(
        load_reports, ["bucket"], search.find_shared_anchors, _HOT_KEY_FLAGS_SCHEMA
    )
    segments = map_cogroups(
        blocks, shared_anchors, ["block"], search.send_segments, _SEGMENTS_SCHEMA
    )
    matches = map_groups(segments, ["bucket"], search.match_suffixes, _MATCHES_SCHEMA)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA).add(source.schema["source"])
    return map_cogroups(blocks, matches, ["block"], search.cut, result_schema)


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, aligned to character boundaries, preserving all columns.

    Documents whose text is removed entirely are dropped. Documents that had no text are kept, with an empty text.
    """
    deduplicated = find_duplicate_spans(
        documents, min_bytes, whole_characters=True
    ).filter("n_bytes = 0 OR length(kept) > 0")
    columns = {name: col("source")[name] for name in documents.columns} | {
        "text": col("kept").cast("string")
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def partition_into_blocks(source: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Repartition by a new `block` column into blocks of about `block_bytes`. Return the rows and the block count."""
    rows = source.withColumn("block", xxhash64("doc_id", length("text")))
    size = length("text") + WORD_BYTES
    sizes_by_hash = summarize(rows, ["block"], size=F.sum(size), largest=F.max(size))
    total_bytes, max_skew_bytes = sizes_by_hash.selectExpr(
        "coalesce(sum(size), 1)", "coalesce(max(size - largest), 0)"
    ).first()
    if max_skew_bytes > block_bytes:
        # Duplicate rows all hash to one block, so hash unique row ids instead. Materialize them to be stable on retry.
        rows = materialize(
            source.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        min(ceil(total_bytes / _MIN_BLOCK_BYTES), _MIN_BLOCKS),
    )
    return (
        rows.withColumn("block", expr(f"int(pmod(block, {num_blocks}))")).repartition(
            "block"
        ),
        num_blocks,
    )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Executor-side steps of the search. Each method processes one block or one bucket."""

    window: int
    buckets: int
    hot_load: int
    whole_characters: bool

    def report_anchors(self, documents: pa.Table) -> Result:
        segments = DocumentBlock(documents, self.window, self.buckets).originals
        weighted_keys = np.repeat(
            segments.key, -(-segments.windows // _WINDOWS_PER_LOAD)
        )
        keys, load = np.unique(weighted_keys, return_counts=True)
        rows = _group_by_destination(
            "bucket", keys >> TAG_BITS, tag=keys.astype(np.int32), load=load
        )
        return _with_source_key(rows, "block", documents)

    def find_shared_anchors(self, load_reports: pa.Table) -> Result:
        tags, counts = flatten_lists(load_reports["tag"])
        anchor_ids = np.unique(tags, return_inverse=True)[1]
        load = np.bincount(anchor_ids, flatten_lists(load_reports["load"])[0])[
            anchor_ids
        ]
        block_ids = np.repeat(load_reports["block"].to_numpy(), counts)
        is_shared = load > 1
        rows = _group_by_destination(
            "block",
            block_ids[is_shared],
            tag=tags[is_shared],
            is_hot=load[is_shared] >= self.hot_load,
        )
        return _with_source_key(rows, "bucket", load_reports)

    def send_segments(self, documents: pa.Table, shared_anchors: pa.Table) -> Result:
        if not len(shared_anchors):
            return []
        block = DocumentBlock(documents, self.window, self.buckets)
        tags, counts = flatten_lists(shared_anchors["tag"])
        keys = np.repeat(
            shared_anchors["bucket"].to_numpy().astype(np.int64), counts
        ) << TAG_BITS | tags.view(np.uint32)
        is_hot = flatten_lists(shared_anchors["is_hot"])[0]

        batches = [
            _pack_segments(
                block, block.originals[_is_in(block.originals.key, keys[~is_hot])]
            )
        ]
        hot_segments = block.originals[_is_in(block.originals.key, keys[is_hot])]
        for batch_slice in slice_by_size(
            hot_segments.windows, _SINGLE_WINDOWS_PER_BATCH
        ):
            batches.append(
                _pack_segments(block, block.single_windows(hot_segments[batch_slice]))
            )
        rows = {
            name: pa.chunked_array([batch[name] for batch in batches])
            for name in batches[0]
        }
        return _with_source_key(rows, "block", documents)

    def match_suffixes(self, packed_segments: pa.Table) -> Result:
        starts, counts = flatten_lists(packed_segments["start"])
        windows, doc_ids, lanes = (
            flatten_lists(packed_segments[name])[0]
            for name in ("windows", "doc_id", "lane")
        )
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(map(decompress, packed_segments["texts"].to_pylist())), np.uint8
        )
        offsets = lengths_to_offsets(windows.astype(np.int64) + self.window - 1)[:-1]

        runs = []
        for lane in np.unique(lanes):
            lane_segments = np.flatnonzero(lanes == lane)
            suffixes = concat_ranges(offsets[lane_segments], windows[lane_segments])
            segment_ids = np.repeat(lane_segments, windows[lane_segments])
            is_duplicate = (
                longest_previous_factors(
                    data, suffixes, doc_ids[segment_ids], self.window, self.window
                )
                > 0
            )
            suffixes = suffixes[is_duplicate]
            segment_ids = segment_ids[is_duplicate]
            run_offsets = run_starts(suffixes - np.arange(len(suffixes)))
            runs.append(
                (
                    segment_ids[run_offsets],
                    suffixes[run_offsets],
                    run_lengths(run_offsets, len(suffixes)),
                )
            )
        segment_ids, first_suffixes, lengths = map(np.concatenate, zip(*runs))
        block_ids = np.repeat(packed_segments["block"].to_numpy(), counts)
        return _group_by_destination(
            "block",
            block_ids[segment_ids],
            start=starts[segment_ids] + first_suffixes - offsets[segment_ids],
            windows=lengths,
        )

    def cut(self, documents: pa.Table, matches: pa.Table) -> Result:
        block = DocumentBlock(documents, self.window, self.buckets)
        starts, ends = _merge_windows_into_spans(
            block, _find_duplicate_windows(block, matches)
        )
        if self.whole_characters:
            starts, ends = _align_to_character_boundaries(block, starts, ends)

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        spans_before = np.searchsorted(starts, block.bounds)
        offsets = starts - block.bounds[block.row_at(starts)]
        return {
            "doc_id": block.documents["doc_id"],
            "n_bytes": np.diff(block.bounds),
            "spans": to_list_array(
                pa.StructArray.from_arrays(
                    [offsets, ends - starts], ["start", "length"]
                ),
                spans_before,
            ),
            "kept": to_binary_array(
                kept_bytes,
                block.bounds - lengths_to_offsets(ends - starts)[spans_before],
            ),
            "source": block.documents["source"],
        }


def _group_by_destination(
    key_column: str, destinations: np.ndarray, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Return one row per destination, with its values collected into arrays."""
    order = np.argsort(destinations, kind="stable")
    group_starts = run_starts(destinations[order])
    list_columns = {
        name: to_list_array(column[order], np.append(group_starts, len(order)))
        for name, column in values.items()
    }
    return {key_column: pa.array(destinations[order[group_starts]]), **list_columns}


def _with_source_key(rows: dict, key_column: str, group: pa.Table) -> dict:
    """Add the source group's key to the rows as a constant column."""
    return {
        **rows,
        key_column: pa.repeat(group[key_column][0], len(next(iter(rows.values())))),
    }


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack_segments(block: DocumentBlock, segments: Segments) -> dict[str, pa.Array]:
    segments = segments[np.argsort(segments.key >> TAG_BITS, kind="stable")]
    buckets = segments.key >> TAG_BITS
    lanes = segments.key % _LANES
    doc_ids = block.id_at(segments.start)
    data, bounds = block.texts(segments)
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = [
        compress(data[begin:end])
        for begin, end in pairwise([*bounds[run_starts(buckets)], len(data)])
    ]
    rows = _group_by_destination(
        "bucket",
        buckets,
        start=segments.start,
        windows=segments.windows,
        doc_id=doc_ids,
        lane=lanes,
    )
    return {**rows, "texts": pa.array(texts, pa.binary())}


def _find_duplicate_windows(block: DocumentBlock, matches: pa.Table) -> np.ndarray:
    """Return a mask of the block positions that start a window also found in an earlier document.

    A copied segment is fully marked if its original is in an earlier document; otherwise it inherits the original's mask.
    """
    has_earlier_original = block.id_at(block.copies.start) > block.id_at(
        block.copied_from
    )
    starts = np.concatenate(
        [flatten_lists(matches["start"])[0], block.copies.start[has_earlier_original]]
    )
    windows = np.concatenate(
        [
            flatten_lists(matches["windows"])[0],
            block.copies.windows[has_earlier_original],
        ]
    )
    edges = np.zeros(len(block.data) + 1, bool)
    edges[starts] = True
    edges[starts + windows] ^= True
    is_duplicate = np.logical_xor.accumulate(edges)

    same_doc_copies = block.copies[~has_earlier_original]
    original_starts = block.copied_from[~has_earlier_original]
    for batch_slice in slice_by_size(
        same_doc_copies.windows, _SINGLE_WINDOWS_PER_BATCH
    ):
        lengths = same_doc_copies.windows[batch_slice]
        is_duplicate[concat_ranges(same_doc_copies.start[batch_slice], lengths)] = (
            is_duplicate[concat_ranges(original_starts[batch_slice], lengths)]
        )
    return is_duplicate


def _merge_windows_into_spans(
    block: DocumentBlock, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent duplicate windows within each document. Return the span start and end offsets."""
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    starts = edges[0::2]
    ends = edges[1::2] + block.window - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (np.diff(block.row_at(starts)) > 0)
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _align_to_character_boundaries(
    block: DocumentBlock, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    return starts, ends
