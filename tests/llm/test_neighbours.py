"""Tests for nearest-neighbour search with the posting-list index against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from plantbook.llm import queries
from plantbook.llm.centroids import CentroidGraph, normalise_rows
from plantbook.llm.neighbours import (
    SearchParams,
    build_index,
    nearest_neighbours,
    search,
    tune_search_params,
)
from tests.llm.support import table
from tests.support import values


def embeddings(spark, rows):
    return table(spark, "vec_id bigint, embedding array<float>", rows)


def make_clustered_vectors(count: int, vary_norms: bool) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    vectors = normalise_rows(
        centres[rng.integers(60, size=count)] + rng.normal(0, 0.4, (count, 24))
    )
    return (vectors * (rng.lognormal(0, 0.7, (count, 1)) if vary_norms else 1)).astype(
        np.float32
    )


def compute_recall(result_df, vectors: np.ndarray) -> float:
    """Return mean recall@20 after validating the count, order and scores of each query's neighbours."""
    vectors = vectors.astype(float)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(
        result_df, "query_id", "rank", "vec_id", "score"
    ):
        assert (
            score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
            and vec_id != query_id
        )
        assert rank == len(neighbours_by_query[query_id]) + 1
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    recalls = []
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 20
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        recalls.append(
            np.isin(
                ranked_ids[ranked_ids != query_id][:20],
                [vec_id for _, vec_id in neighbours],
            ).mean()
        )
    return float(np.mean(recalls))


def test_recall_on_sample_embeddings(spark, sample_folder):
    folder = sample_folder("sf0.1")
    vectors = [
        vector
        for _, vector in values(
            queries.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
        )
    ]
    assert (
        compute_recall(queries.nearest_embeddings(spark, folder), np.array(vectors))
        >= 0.95
    )


@pytest.mark.parametrize("lengths_vary", [False, True])
def test_tuned_params_generalise_to_all_queries_and_probe_few_lists(
    spark, lengths_vary
):
    vectors = make_clustered_vectors(12_000, lengths_vary)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, sample_components=100_000)
    search_params = tune_search_params(
        index, df.filter("vec_id % 20 = 0"), sample_queries=150
    )

    assert index.home_sizes.sum() == len(vectors) < index.sizes.sum()
    assert (
        search_params.beam < len(index.sizes) / 2
        and search_params.measured_recall >= 0.97
    )
    assert (
        compute_recall(
            search(index, df.filter("vec_id % 20 = 0"), search_params), vectors
        )
        >= 0.93
    )


def test_duplicate_vectors_tie_break_by_smallest_id_and_exhaustive_search_is_exact(
    strained,
):
    vectors = make_clustered_vectors(1_500, False)
    vectors[::3] = vectors[0]
    df = embeddings(strained, list(enumerate(vectors.tolist())))
    index = build_index(df, list_size=8)
    assert (
        compute_recall(
            search(
                index,
                df.filter("vec_id % 20 = 0"),
                SearchParams(len(index.sizes), np.inf),
            ),
            vectors,
        )
        == 1
    )
    assert (
        compute_recall(
            search(index, df.filter("vec_id % 20 = 0"), SearchParams(32, 1.0)), vectors
        )
        > 0.3
    )


def test_heavily_duplicated_row_is_indexed_once(strained):
    vectors = make_clustered_vectors(400, False)
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(strained, rows + [rows[20]] * 200)
    index = build_index(df)
    assert index.home_sizes.sum() == len(vectors)
    assert (
        compute_recall(
            search(
                index,
                df.filter("vec_id % 20 = 0"),
                SearchParams(len(index.sizes), np.inf),
            ),
            vectors,
        )
        == 1
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0, -0.0]),
        (23, [1, None]),
        (24, [nan, 1]),
        (25, [1, -inf]),
        (None, [1, 1]),
    ]
    df = embeddings(
        spark,
        [(0, [1, 2]), (0, [1, 2]), (1, [-1, 0]), (3, [0, 1]), (2, [2]), *invalid_rows],
    )
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    assert values(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbours(df, df.filter("vec_id % 20 = 0")).count() == 0


def test_graph_search_finds_nearest_centroids():
    points = normalise_rows(np.random.default_rng(2).normal(size=(4_000, 8)))
    graph = CentroidGraph.fit(points, 500)
    actual_ids, distances = graph.search(points[:200], beam=16)
    expected_ids = np.argsort(-points[:200] @ graph.centroids.T, axis=1)
    assert (actual_ids[:, :5] == expected_ids[:, :5]).mean() > 0.98 and (
        np.diff(distances) >= 0
    ).all()
