"""Approximate nearest neighbour search by inner product, using balanced posting lists (Chen et al., NeurIPS 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query searches the centroid graph and probes the lists whose distance is within a given ratio of the nearest one's.
An extra dimension maps all vectors onto a sphere, where maximising the inner product minimises the distance.

Posting lists are concatenated and split into equal-sized blocks, so a long list just spans more blocks, and the
queries for a hot block are split into batches. Each task therefore holds one block and one batch, regardless of skew.

Rows without a vec_id are ignored, as are vectors that are null, zero, or contain a null or non-finite component. Short
vectors are zero-padded. Duplicate rows count once, and a query's own vec_id is excluded from its results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from plantbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    run_starts,
)
from plantbook.llm.centroids import CentroidGraph, normalise_rows
from plantbook.llm.tasks import Result, map_batches, map_cogroups
from plantbook.llm.vectors import (
    MATCHES_SCHEMA,
    Vectors,
    find_top_k_matches,
    rank_matches,
    filter_valid_embeddings,
)
from plantbook.operators.hot_keys import HotKeys
from plantbook.operators.relational import skew_join, summarize
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.tables import create_small_table

DEFAULT_NUM_NEIGHBOURS = 20

_COMPONENTS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BLOCK = 1 << 21
_MIN_BLOCKS = 16
_QUERIES_PER_BATCH = 4_096
_SAMPLES_PER_LIST = 8
_MIN_BEAM_WIDTH = 32


@dataclass(frozen=True)
class PostingIndex:
    """The materialised `postings` (list_id, id, vector, is_home) and the posting list metadata needed for search."""

    postings: DataFrame
    graph: Broadcast
    dimensions: int
    k: int
    sizes: np.ndarray
    home_sizes: np.ndarray


@dataclass(frozen=True)
class SearchParams:
    """The beam width for the centroid graph search and the maximum distance ratio for probing a posting list."""

    beam: int
    ratio: float
    measured_recall: float | None = None


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Index `embeddings`, tune on a sample of `queries`, then run all queries. Both need vec_id and embedding."""
    index = build_index(embeddings, k)
    return search(index, queries, tune_search_params(index, queries))


def build_index(
    embeddings: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    list_size: int = 64,
    replicas: int = 4,
    slack: float = 0.1,
    sample_components: int = 1 << 22,
) -> PostingIndex:
    """Build an index for top-`k` search, with about `list_size` vectors per posting list before replication.

    Centroids are fitted on a sample of at most `sample_components` vector components. The centroid count is capped at
    one eighth of the sampled vectors to bound the broadcast size; beyond that cap, lists grow longer. Only the `k + 1`
    smallest ids are indexed for duplicate vectors: ties go to the smaller id, so the rest could never be returned.
    """
    spark = embeddings.sparkSession
    valid_df = filter_valid_embeddings(embeddings)
    if HotKeys(embeddings, "vec_id").exist(["vec_id"]):
        # Duplicate rows share a rank, so a large number of them would pass the filter below and skew a single task.
        valid_df = valid_df.distinct()
    duplicate_rank = expr("dense_rank() OVER (PARTITION BY vector ORDER BY id)")
    vectors_df = materialize_as_parquet(
        valid_df.withColumn("copy", duplicate_rank)
        .filter(f"copy <= {k + 1}")
        .distinct(),
        "vectors",
    )
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    num_vectors, dimensions, max_norm = vectors_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)", f"coalesce(max({norm_expr}), 1D)"
    ).first()

    def map_to_unit_sphere(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = Vectors.of(rows, dimensions).rows / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    sample = map_to_unit_sphere(
        _sample_vectors(
            vectors_df.filter("copy = 1"), max(sample_components // dimensions, 1)
        )
    )
    num_lists = max(min(num_vectors // list_size, len(sample) // _SAMPLES_PER_LIST), 1)
    graph = spark.sparkContext.broadcast(
        CentroidGraph.fit(
            sample if num_vectors else np.ones((1, dimensions + 1)), num_lists
        )
    )

    def assign_to_lists(batch: pa.RecordBatch) -> Result:
        nearest_lists, is_assigned = graph.value.assign(
            map_to_unit_sphere(batch), replicas, slack
        )
        row_indices, list_ranks = np.nonzero(is_assigned)
        replicated = batch.take(row_indices)
        return {
            "list_id": nearest_lists[is_assigned],
            "id": replicated["id"],
            "vector": replicated["vector"],
            "is_home": list_ranks == 0,
        }

    schema = f"list_id int, id bigint, vector {dict(vectors_df.dtypes)['vector']}, is_home boolean"
    postings_df = materialize_as_parquet(
        map_batches(
            vectors_df, assign_to_lists, schema, "vector", _COMPONENTS_PER_BATCH
        ),
        "postings",
    )
    sizes, home_sizes = np.zeros((2, num_lists), np.int64)
    for list_id, size, home_size in summarize(
        postings_df, ["list_id"], size="count(*)", own="count_if(is_home)"
    ).collect():
        sizes[list_id], home_sizes[list_id] = size, home_size
    return PostingIndex(postings_df, graph, dimensions, k, sizes, home_sizes)


def tune_search_params(
    index: PostingIndex,
    queries: DataFrame,
    target_recall: float = 0.97,
    sample_queries: int = 400,
) -> SearchParams:
    """Find the narrowest search that reaches `target_recall` against brute force on up to `sample_queries` queries."""
    sample = Vectors.of(
        _sample_vectors(_prepare_queries(queries), sample_queries).sort_by("id"),
        index.dimensions,
    )
    dimensions, k = index.dimensions, index.k

    def search_brute_force(batch: pa.RecordBatch) -> Result:
        all_indices = np.arange(len(sample.ids)), np.arange(len(batch))
        return find_top_k_matches(
            sample, Vectors.of(batch, dimensions), [all_indices], k
        )

    ground_truth_df = rank_matches(
        map_batches(
            index.postings.filter("is_home"),
            search_brute_force,
            MATCHES_SCHEMA,
            "vector",
            _COMPONENTS_PER_BATCH,
        ),
        k,
    )
    # Safe to broadcast: `ground_truth_df` has at most `k` rows per sampled query.
    true_postings = (
        index.postings.selectExpr("id AS vec_id", "list_id")
        .join(broadcast(ground_truth_df), "vec_id")
        .toArrow()
    )
    if not len(true_postings):
        return SearchParams(len(index.sizes), np.inf)
    true_postings = true_postings.sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    query_indices = np.searchsorted(sample.ids, true_postings["query_id"].to_numpy())
    list_ids = true_postings["list_id"].to_numpy()
    neighbour_starts = run_starts(query_indices, true_postings["rank"].to_numpy())

    beam_width = max(_MIN_BEAM_WIDTH, k + 1)
    while True:
        nearest_lists, distances = index.graph.value.search(
            _normalise_and_pad_queries(sample), beam_width
        )
        ratios = np.full((len(nearest_lists), len(index.sizes)), np.inf)
        np.put_along_axis(ratios, nearest_lists, distances / distances[:, :1], axis=1)
        required_ratios = np.minimum.reduceat(
            ratios[query_indices, list_ids], neighbour_starts
        )
        if np.isfinite(
            ratio := np.quantile(required_ratios, target_recall, method="inverted_cdf")
        ):
            return SearchParams(
                beam_width, float(ratio), float(np.mean(required_ratios <= ratio))
            )
        beam_width *= 2


def search(index: PostingIndex, queries: DataFrame, params: SearchParams) -> DataFrame:
    """Return the top `index.k` matches per query as query_id, rank (1-based), vec_id and score (the inner product).

    Scores are computed in double precision on the original vectors, and ties go to the smaller vec_id.
    """
    graph = index.graph
    dimensions = index.dimensions
    k = index.k
    home_sizes = index.home_sizes
    offsets = lengths_to_offsets(index.sizes)
    block_size = max(
        min(_COMPONENTS_PER_BLOCK // dimensions, int(offsets[-1]) // _MIN_BLOCKS), 1
    )
    first_block = offsets[:-1] // block_size
    block_count = np.where(
        index.sizes > 0, (offsets[1:] - 1) // block_size - first_block + 1, 0
    )

    def build_probes(batch: pa.RecordBatch) -> Result:
        nearest_lists, distances = graph.value.search(
            _normalise_and_pad_queries(Vectors.of(batch, dimensions)), params.beam
        )
        needs_more_candidates = (
            np.cumsum(home_sizes[nearest_lists], axis=1) - home_sizes[nearest_lists]
            <= k
        )
        row_indices, list_ranks = np.nonzero(
            (distances / distances[:, :1] <= params.ratio) | needs_more_candidates
        )
        list_ids = nearest_lists[row_indices, list_ranks]
        block_ids = concat_ranges(first_block[list_ids], block_count[list_ids])
        row_indices = np.repeat(row_indices, block_count[list_ids])
        list_ids = np.repeat(list_ids, block_count[list_ids])
        order = np.lexsort((block_ids, row_indices))
        group_starts = run_starts(row_indices[order], block_ids[order])
        replicated = batch.take(row_indices[order[group_starts]])
        probed_lists = to_list_array(
            list_ids[order], np.append(group_starts, len(order))
        )
        return {
            "block": block_ids[order[group_starts]],
            "id": replicated["id"],
            "vector": replicated["vector"],
            "lists": probed_lists,
        }

    def scan_posting_lists(postings: pa.Table, probes: pa.Table) -> Result:
        probed_list_ids, counts = flatten_lists(probes["lists"])
        query_indices = np.repeat(np.arange(len(probes)), counts)
        posting_list_ids = postings["list_id"].to_numpy()
        candidate_groups = (
            (
                query_indices[probed_list_ids == list_id],
                np.flatnonzero(posting_list_ids == list_id),
            )
            for list_id in np.intersect1d(probed_list_ids, posting_list_ids)
        )
        return find_top_k_matches(
            Vectors.of(probes, dimensions),
            Vectors.of(postings, dimensions),
            candidate_groups,
            k,
        )

    valid_queries_df = _prepare_queries(queries)
    schema = f"block bigint, id bigint, vector {dict(valid_queries_df.dtypes)['vector']}, lists array<int>"
    components_per_batch = (
        _COMPONENTS_PER_BATCH * dimensions // max(params.beam, dimensions)
    )
    probes_df = materialize_as_parquet(
        map_batches(
            valid_queries_df, build_probes, schema, "vector", components_per_batch
        ),
        "probes",
    )
    batch_counts_df = summarize(
        probes_df, ["block"], batches=f"ceil(count(*) / {_QUERIES_PER_BATCH})"
    )

    def assign_batches(df: DataFrame, batch_expr: str) -> DataFrame:
        return (
            skew_join(df, batch_counts_df, "block")
            .withColumn("batch", expr(batch_expr))
            .drop("batches")
        )

    posting_blocks_df = assign_batches(
        _assign_posting_blocks(index, block_size), "explode(sequence(0L, batches - 1))"
    )
    probe_batches_df = assign_batches(probes_df, "pmod(xxhash64(id), batches)")
    return rank_matches(
        map_cogroups(
            posting_blocks_df,
            probe_batches_df,
            ["block", "batch"],
            scan_posting_lists,
            MATCHES_SCHEMA,
        ),
        k,
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return summarize(filter_valid_embeddings(queries), ["id"], vector="min(vector)")


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` rows by id hash. Prefiltering avoids every task sending `max_rows` rows of its own."""
    modulus = max(vectors.count() // (2 * max_rows), 1)
    sampled_df = vectors.filter(f"pmod(xxhash64(id), {modulus}) = 0").orderBy(
        xxhash64("id"), "vector"
    )
    return sampled_df.select("id", "vector").limit(max_rows).toArrow()


def _normalise_and_pad_queries(queries: Vectors) -> np.ndarray:
    return np.column_stack([normalise_rows(queries.rows), np.zeros(len(queries.ids))])


def _assign_posting_blocks(index: PostingIndex, block_size: int) -> DataFrame:
    list_ranges = zip(lengths_to_offsets(index.sizes).tolist(), index.sizes.tolist())
    rows = [
        {"list_id": list_id, "start": start, "size": size}
        for list_id, (start, size) in enumerate(list_ranges)
    ]
    layout_df = create_small_table(
        index.postings.sparkSession, rows, "list_id int, start bigint, size bigint"
    )
    block_expr = f"(start + pmod(xxhash64(id), size)) DIV {block_size} AS block"
    return index.postings.join(broadcast(layout_df), "list_id").selectExpr(
        block_expr, "list_id", "id", "vector"
    )
