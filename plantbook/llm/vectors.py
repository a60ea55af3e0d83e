"""Dense vector blocks and exact top-k inner product search between them."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantbook.llm.arrays import to_list_array, flatten_lists, run_lengths, run_starts
from plantbook.llm.tasks import Result

# The top matches of one query within one block. Scores are negated so that matches sort best first, then by id.
MATCHES_SCHEMA = (
    "query_id bigint, matches array<struct<negated: double, vec_id: bigint>>"
)

# The number of scores held in memory at once.
_MAX_MATRIX_ELEMENTS = 1 << 19

# Rounding error in a matrix product varies by position, but is far below this fraction of the largest possible score.
_ROUNDING_TOLERANCE = 1e-10


class Vectors(NamedTuple):
    """Vector ids and a float64 matrix with one row per id."""

    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Read the id and vector columns, zero-padding or truncating each vector to `dimensions` components."""
        values, lengths = flatten_lists(table["vector"])
        has_value = (
            np.arange(max(lengths.max(initial=0), dimensions)) < lengths[:, None]
        )
        matrix = np.zeros(has_value.shape)
        matrix[has_value] = values
        return cls(table["id"].to_numpy(), np.ascontiguousarray(matrix[:, :dimensions]))


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null vec_id and a non-zero embedding of finite components."""
    df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector").filter(
        "id IS NOT NULL"
    )
    # Spark orders NaN above infinity.
    is_finite = (
        "array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"
    )
    is_non_zero = "(array_min(vector) != 0 OR array_max(vector) != 0)"
    return df.filter(
        f"{is_finite} AND {is_non_zero} AND size(array_compact(vector)) = size(vector)"
    )


def find_top_k_matches(
    queries: Vectors,
    candidates: Vectors,
    block_pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Result:
    """Return each query's top `k` candidates as `MATCHES_SCHEMA`, excluding those with the query's own id.

    `block_pairs` gives the row indices of `queries` and `candidates` to compare. A matrix product selects a shortlist,
    which is rescored pair by pair so that identical vectors tie exactly regardless of their position.
    """
    tolerances = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries.rows, axis=1)
        * np.linalg.norm(candidates.rows, axis=1).max()
    )
    thresholds = np.full(len(queries.ids), np.finfo(float).min)
    partial_results = []
    for query_indices, candidate_indices in block_pairs:
        for query_batch in np.array_split(
            query_indices,
            len(query_indices) * len(candidate_indices) // _MAX_MATRIX_ELEMENTS + 1,
        ):
            scores = queries.rows[query_batch] @ candidates.rows[candidate_indices].T
            scores[
                queries.ids[query_batch, None] == candidates.ids[candidate_indices]
            ] = -np.inf
            if len(candidate_indices) > k:
                thresholds[query_batch] = np.maximum(
                    thresholds[query_batch],
                    np.partition(scores, -k)[:, -k] - tolerances[query_batch],
                )
            row, column = np.nonzero(scores >= thresholds[query_batch, None])
            exact_scores = _inner_products(
                queries.rows,
                query_batch[row],
                candidates.rows,
                candidate_indices[column],
            )
            partial_results.append(
                _top_k_per_query(
                    queries.ids[query_batch[row]],
                    -exact_scores,
                    candidates.ids[candidate_indices[column]],
                    k,
                )
            )
    if not partial_results:
        return []
    query_ids, negated_scores, vec_ids = _top_k_per_query(
        *map(np.concatenate, zip(*partial_results)), k
    )
    query_starts = run_starts(query_ids)
    matches = pa.StructArray.from_arrays(
        [negated_scores, vec_ids], ["negated", "vec_id"]
    )
    return {
        "query_id": query_ids[query_starts],
        "matches": to_list_array(matches, np.append(query_starts, len(query_ids))),
    }


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge the `MATCHES_SCHEMA` rows of all blocks into each query's top `k`: query_id, rank, vec_id and score.

    Spark applies the rank limit within each task before the shuffle.
    """
    rank = expr("dense_rank() OVER (PARTITION BY query_id ORDER BY negated, vec_id)")
    top_matches = (
        matches.selectExpr("query_id", "inline(matches)")
        .withColumn("rank", rank)
        .filter(f"rank <= {k}")
    )
    return top_matches.selectExpr(
        "query_id", "rank", "vec_id", "0D - negated AS score"
    ).distinct()


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(left_indices)),
        len(left_indices) * left.shape[1] // _MAX_MATRIX_ELEMENTS + 1,
    )
    return np.concatenate(
        [
            (left[left_indices[batch]] * right[right_indices[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


def _top_k_per_query(
    query_ids: np.ndarray, negated_scores: np.ndarray, vec_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` distinct matches for each query, in rank order."""
    order = np.lexsort((vec_ids, negated_scores, query_ids))
    order = order[run_starts(query_ids[order], vec_ids[order])]
    query_starts = run_starts(query_ids[order])
    order = order[
        np.arange(len(order))
        - np.repeat(query_starts, run_lengths(query_starts, len(order)))
        < k
    ]
    return query_ids[order], negated_scores[order], vec_ids[order]
