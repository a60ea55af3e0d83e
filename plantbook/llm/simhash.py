"""Near-duplicate detection with SimHash: fingerprints within a small Hamming distance form connected components.

Identical fingerprints are deduplicated first. The rest are bucketed so that every close pair shares a bucket. Each
bucket is searched with a `GrayIndex`, and the task emits only a spanning forest of the edges it finds.
"""

import re
from collections.abc import Iterator
from itertools import repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from xxhash import xxh64_intdigest

from plantbook.llm.gray_index import GrayIndex
from plantbook.llm.tasks import Result, map_batches, map_groups, to_utf8_bytes
from plantbook.operators.components import connected_components
from plantbook.operators.relational import lookup, skew_join, summarize, union_all
from plantbook.sources.scratch import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BITS = 64
_BUCKET_KEYS = ["mask", "pattern"]

# Target fingerprints per bucket: enough to amortise building the index, and few enough to fit in the CPU cache.
_TARGET_BUCKET_SIZE = 2_048
_MIN_BUCKET_BITS = 4

# Broadcast up to this many duplicate ids, so that the anti join does not shuffle the texts.
_MAX_BROADCAST_IDS = 1_000_000

# Long texts are read in chunks that end at whitespace, to avoid holding all their words in memory.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of a text: the bits set in over half the XXH64 hashes of its word shingles.

    A-Z are lower-cased and words are split on ASCII whitespace. A text shorter than one shingle is treated as a single
    shingle, and a text without words has fingerprint 0.
    """
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for batch in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, batch, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, _BITS)
            .sum(0, np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's doc_id and the `fingerprint` of its full text as a signed bigint. Null text counts as empty."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Result:
        hashes = np.array(
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()],
            np.uint64,
        )
        return {"doc_id": batch["doc_id"], "fingerprint": hashes.view(np.int64)}

    return map_batches(
        documents.select("doc_id", to_utf8_bytes("text")),
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
        "text",
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    largest_cell: int = 500_000,
) -> DataFrame:
    """Add `component_id` to (doc_id, fingerprint): the smallest doc_id in the row's connected component.

    Edges connect fingerprints within Hamming distance `max_distance`. No task searches more than `largest_cell`
    fingerprints at once, and this limit does not drop any edges.
    """
    df = materialize_as_parquet(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    distinct_df = materialize_as_parquet(
        summarize(df, ["fingerprint"], first_id="min(doc_id)"),
        "fingerprints",
        df.count(),
    )
    num_distinct = distinct_df.count()

    def find_spanning_edges(bucket: pa.Table) -> Result:
        index = GrayIndex(bucket["fingerprint"].to_numpy().view(np.uint64))
        hashes = index.fingerprints.view(np.int64)
        roots = hashes[index.groups(max_distance)]
        return {"fingerprint": hashes[hashes != roots], "root": roots[hashes != roots]}

    buckets = _bucket_fingerprints(
        distinct_df.select("fingerprint"), num_distinct, max_distance + 1, largest_cell
    )
    edges = map_groups(
        buckets, _BUCKET_KEYS, find_spanning_edges, "fingerprint bigint, root bigint"
    )
    components = materialize_as_parquet(
        connected_components(edges, num_distinct).toDF("fingerprint", "root"),
        "fingerprints",
        num_distinct,
    )
    canonical_ids = summarize(
        components.join(distinct_df, "fingerprint"), ["root"], leader_id="min(first_id)"
    )
    joined = lookup(
        distinct_df,
        lookup(components, canonical_ids, "root", salt_from=components),
        "fingerprint",
    )
    labels = joined.selectExpr(
        "fingerprint", "coalesce(leader_id, first_id) AS component_id"
    )
    return lookup(df, labels, "fingerprint", salt_from=df).select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the group's smallest doc_id) for every row, including duplicates.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. A row with a null doc_id is assigned
    to a group but is never its canonical document. Other columns are ignored.
    """
    return group_fingerprints(
        fingerprint_documents(documents, shingle_words), max_distance
    )


def deduplicate_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each of the `near_duplicate_groups`, with all its columns.

    Rows with a null doc_id are dropped. Rows that share a doc_id count as one document, represented by the row whose
    text sorts first.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    id_stats = summarize(
        groups, ["doc_id"], copies="count(*)", leads="any(doc_id = component_id)"
    )
    id_stats = materialize_as_parquet(
        id_stats.filter("NOT leads OR leads AND copies > 1"),
        "duplicates",
        documents.count(),
    )
    valid_docs = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = id_stats.select("doc_id")
    if duplicate_ids.count() <= _MAX_BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    deduplicated = valid_docs.join(
        duplicate_ids, valid_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not (repeated_canonical_ids := id_stats.filter("leads")).isEmpty():
        repeated_rows = valid_docs.join(repeated_canonical_ids, "doc_id", "left_semi")
        canonical_rows = summarize(
            repeated_rows, ["doc_id"], row="min_by(struct(*), coalesce(text, ''))"
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words: list[bytes] = []
    has_shingles = False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk.group().lower().split()
        has_shingles |= len(words) >= size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _bucket_fingerprints(
    distinct_df: DataFrame, num_distinct: int, num_bands: int, largest_cell: int
) -> DataFrame:
    """Assign fingerprints to buckets keyed by a bit `mask` and the fingerprint's `pattern` under that mask.

    Two fingerprints that differ in fewer than `num_bands` bits agree on at least one of `num_bands` disjoint bands.
    The same holds for a bucket's unmasked bits, so an oversized bucket is split again using all of those bits. Its
    members differ only in unmasked bits, so at the default settings five passes leave no oversized bucket, however
    skewed the data.
    """
    band_width = min(
        max(ceil(log2(max(num_distinct, 1) / _TARGET_BUCKET_SIZE)), _MIN_BUCKET_BITS),
        _BITS // num_bands,
    )
    bucketed = _replicate_with_extended_masks(
        distinct_df.withColumn("mask", lit(0)), [0], band_width, num_bands
    )
    num_unmasked = _BITS - band_width
    completed = []
    while (
        min(num_distinct, 2**num_unmasked) > largest_cell and num_unmasked >= num_bands
    ):
        oversized_buckets = materialize_as_parquet(
            bucketed.groupBy(*_BUCKET_KEYS).count().filter(f"count > {largest_cell}"),
            "crowded-cells",
        )
        masks = [
            row.mask % 2**_BITS
            for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        completed.append(
            skew_join(bucketed, oversized_buckets, _BUCKET_KEYS, "left_anti")
        )
        rows_to_rebucket = materialize_as_parquet(
            skew_join(bucketed, oversized_buckets, _BUCKET_KEYS, "left_semi"),
            "crowded-cells",
        )
        band_width = num_unmasked // num_bands
        bucketed = _replicate_with_extended_masks(
            rows_to_rebucket, masks, band_width, num_bands
        )
        num_unmasked = num_unmasked - band_width
    return union_all([*completed, bucketed])


def _replicate_with_extended_masks(
    df: DataFrame, masks: list[int], band_width: int, num_bands: int
) -> DataFrame:
    """Replicate each row per band, extending its mask (one of `masks`) with that band's `band_width` unmasked bits."""

    def format_extended_masks(mask: int) -> str:
        unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
        return ", ".join(
            _bigint_literal(
                mask | sum(unmasked_bits[band * band_width : (band + 1) * band_width])
            )
            for band in range(num_bands)
        )

    map_entries = ", ".join(
        f"{_bigint_literal(mask)}, array({format_extended_masks(mask)})"
        for mask in masks
    )
    replicated = df.selectExpr(
        "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
    )
    return replicated.withColumn("pattern", expr("fingerprint & mask"))


def _bigint_literal(bits: int) -> str:
    return f"bigint('{np.uint64(bits).view(np.int64)}')"
