"""Tests for approximate nearest neighbour search, compared with brute-force search."""

import logging
import math
from collections import defaultdict

import numpy as np
import pytest

from placetally.llm import neighbours, queries
from placetally.llm.neighbours import build_index, search_index
from tests.llm.support import read_sample_rows, with_extra_columns
from tests.support import assert_same_rows, collect_rows, table


def _make_vectors_df(spark, rows):
    return table(spark, "vec_id long, embedding array<float>", rows)


def _compute_recall(results_df, matrix: np.ndarray, k: int = 20) -> float:
    """Validate ranks and scores, then return recall@k. Vector ids are row indices into ``matrix``."""
    results_by_query, matrix = defaultdict(list), matrix.astype(np.float64)
    for query_id, rank, vec_id, score in sorted(collect_rows(results_df)):
        assert (
            score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
            and vec_id != query_id
        )
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    hits = 0
    for query_id, results in results_by_query.items():
        assert results == sorted(results) and len(results) == k
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-matrix @ matrix[query_id])[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len({vec_id for _, vec_id in results} & set(exact_ids))
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_on_full_shards_of_random_vectors(spark, spread_of_lengths):
    rng = np.random.default_rng(8)
    scales = np.exp(spread_of_lengths * rng.normal(size=(32_000, 1)))
    matrix = (rng.normal(size=(32_000, 64)) * scales).astype(np.float32)
    vectors = _make_vectors_df(spark, enumerate(matrix))
    assert (
        _compute_recall(
            search_index(
                build_index(vectors), vectors.filter("vec_id < 700"), block_rows=400
            ),
            matrix,
        )
        >= 0.9
    )


def test_clustered_vectors_reach_target_recall_with_small_budget(spark):
    rng = np.random.default_rng(9)
    matrix = (
        np.tile(rng.normal(size=(200, 32)), (40, 1))
        + 0.2 * rng.normal(size=(8_000, 32))
    ).astype("float32")
    vectors = _make_vectors_df(spark, enumerate(matrix))
    assert (
        _compute_recall(
            search_index(
                build_index(vectors, trees=10), vectors.filter("vec_id < 400")
            ),
            matrix,
        )
        >= 0.9
    )
    forest = neighbours._Forest.grow(
        np.arange(len(matrix)), matrix.astype(np.float64), 10, 64, 0
    )
    assert forest.budget_for(0.9, range(100), matrix[:100], 20) <= 640


@pytest.mark.parametrize(
    "noise, share_of_cells",
    [(0.1, 0.25), (100.0, 1.0)],
    ids=["clustered", "without structure"],
)
def test_probe_count_adapts_to_reach_target_recall(
    spark, caplog, noise, share_of_cells
):
    rng = np.random.default_rng(24)
    centroids = np.tile(
        neighbours._l2_normalize(rng.normal(size=(200, 32))) * 6, (40, 1)
    )
    matrix = (centroids + noise * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors = _make_vectors_df(spark, enumerate(matrix))
    index = build_index(
        vectors, trees=8, leaf_size=16, shard_rows=250, sample_rows=2_000
    )
    with caplog.at_level(logging.INFO, neighbours.__name__):
        results_df = search_index(index, vectors.filter("vec_id < 300"), block_rows=200)
    num_probes, num_cells = caplog.records[-1].args
    assert num_cells == 32 and num_probes <= share_of_cells * num_cells
    assert _compute_recall(results_df, matrix) >= 0.9


def test_search_probes_enough_cells_to_return_k_neighbours(spark):
    matrix = np.random.default_rng(25).normal(size=(64, 4)).astype(np.float32)
    vectors = _make_vectors_df(spark, enumerate(matrix))
    results_df = search_index(
        build_index(vectors, trees=2, shard_rows=4), vectors, routing_recall=0.01
    )
    assert _compute_recall(results_df, matrix) > 0 and results_df.count() == 64 * 20


def test_search_scans_enough_leaves_to_return_k_neighbours(spark):
    matrix = np.random.default_rng(23).normal(size=(300, 4)).astype(np.float32)
    vectors = _make_vectors_df(spark, enumerate(matrix))
    assert (
        _compute_recall(
            search_index(
                build_index(vectors, trees=1, leaf_size=2), vectors, recall=0.01
            ),
            matrix,
        )
        > 0
    )


@pytest.mark.parametrize(
    "ids, scale", [([1, 2], 1.0), ([-1, 2**40], 0.1), ([0, 65_536], 1e100)]
)
def test_forest_serialization_round_trip_is_lossless(ids, scale):
    forest = neighbours._Forest.grow(
        np.array(ids), scale * np.array([[1.0, 2.0], [3.0, 4.0]]), 2, 2, 0
    )
    loaded = neighbours._deserialize_arrays(neighbours._serialize_arrays(forest))
    assert all(
        np.array_equal(loaded[name], values) for name, values in vars(forest).items()
    )


@pytest.mark.parametrize("outlier", [1.0, 1e60])
def test_ranking_is_exact_for_score_differences_below_float32_precision(outlier):
    rng = np.random.default_rng(26)
    matrix = rng.normal(size=48) + 1e-9 * rng.normal(size=(500, 48))
    matrix[-1] *= outlier
    forest = neighbours._Forest.grow(np.arange(500), matrix, 3, 16, 0)
    results = forest.nearest(-1, matrix[0], 20, budget=3 * 500)
    assert [vec_id for vec_id, _ in results] == np.argsort(-matrix @ matrix[0])[
        :20
    ].tolist()


def test_candidate_set_grows_monotonically_with_budget_to_cover_all_rows():
    matrix = np.random.default_rng(27).normal(size=(1_001, 8))
    forest = neighbours._Forest.grow(np.arange(len(matrix)), matrix, 1, 8, 0)
    candidate_sets = [
        set(forest.candidates(matrix[0], budget)) for budget in (1, 50, 400, 1_001)
    ]
    assert (
        candidate_sets[0]
        < candidate_sets[1]
        < candidate_sets[2]
        < candidate_sets[3]
        == set(range(len(matrix)))
    )


def test_ties_between_duplicate_vectors_are_broken_by_id_across_shards(spark):
    matrix = np.random.default_rng(10).normal(size=(900, 37)).astype(np.float32)
    matrix[::3] = 3 * matrix[0]
    vectors = _make_vectors_df(spark, enumerate(matrix))
    results_df = search_index(
        build_index(vectors, shard_rows=200), vectors.filter("vec_id = 6"), k=5
    )
    assert sorted(collect_rows(results_df, "rank", "vec_id")) == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [-1.0, 5.0]),
        (2, [-1.0, 5.0]),
        (3, [0.0, 1.0]),
        (4, [1.0] * 3),
    ]
    vectors = _make_vectors_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0]), *valid_rows]
    )
    vectors = with_extra_columns(vectors, "score", "rank", "shard", "dimension")
    expected = {
        1: [(3, 0.0), (2, -1.0), (2, -1.0)],
        2: [(3, 5.0), (1, -1.0), (1, -2.0)],
    }
    expected[3] = [(2, 5.0), (2, 5.0), (1, 0.0), (1, 0.0)]
    assert_same_rows(
        search_index(build_index(vectors), vectors),
        [
            (query_id, rank, *row)
            for query_id, rows in expected.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = _make_vectors_df(spark, [])
    single_row_df = _make_vectors_df(spark, [(1, [1.0])])
    for corpus_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_index(build_index(corpus_df), query_df).collect() == []


def test_recall_on_sample_embeddings(spark, small_dir):
    rows = sorted(read_sample_rows(small_dir, "embeddings", "vec_id", "embedding"))
    query_fn = queries.nearest_embeddings
    assert {
        query_id for (query_id,) in collect_rows(query_fn(spark, small_dir), "query_id")
    } == set(range(0, len(rows), 20))
    assert (
        _compute_recall(
            query_fn(spark, small_dir), np.array([vector for _, vector in rows])
        )
        >= 0.9
    )
