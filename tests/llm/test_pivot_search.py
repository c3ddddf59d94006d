"""Tests for pivot-based similarity search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import embeddings
from tests.support import collect_sorted_rows
from wattledger.llm import pivot_search
from wattledger.llm.pivot_search import (
    Block,
    PivotIndex,
    compute_pivot_distances,
    quantise,
)


def search(spark, rows: list[tuple], k: int, every: int = 1) -> list[tuple]:
    index = PivotIndex.build(quantise(embeddings(spark, rows), 256))
    return collect_sorted_rows(
        index.search(index.table.filter(f"vec_id % {every} = 0"), k)
    )


@pytest.mark.parametrize("block", [4096, 25])
def test_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 4)) * rng.uniform(0, 3, (300, 1))
    vectors = rng.permutation(
        np.vstack([vectors, np.tile(vectors[0], (150, 1)), np.zeros((9, 4))])
    ).astype(np.float32)
    quantised = np.floor(256 * vectors.astype(float)).astype(int)
    expected = [
        (query_id, rank, candidate_id, -negated_score)
        for query_id in range(0, len(vectors), 5)
        for rank, (negated_score, candidate_id) in enumerate(
            sorted(
                (-score, candidate_id)
                for candidate_id, score in enumerate(quantised @ quantised[query_id])
                if candidate_id != query_id
            )[:5],
            1,
        )
    ]
    assert (
        search(
            spark,
            [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
            5,
            every=5,
        )
        == expected
    )


def test_prunes_most_candidates_in_clustered_block():
    rng = np.random.default_rng(1)
    centroids = rng.choice([-100, 100], (20, 64))
    vectors = np.repeat(centroids, 200, axis=0) + rng.integers(-3, 4, (4000, 64))
    block = Block.of(
        np.arange(4000), vectors, compute_pivot_distances(vectors, centroids)
    )
    _, scores, num_scored = block.top(block, 0, 5)
    assert (
        scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
        and num_scored < 400
    )


def test_score_threshold_prunes_distant_block_but_keeps_ties():
    rng = np.random.default_rng(2)
    centroids = rng.choice([-100, 100], (2, 64))
    near_vectors, far_vectors = (
        centroid + rng.integers(-3, 4, (500, 64)) for centroid in centroids
    )
    queries, block = (
        Block.of(np.arange(500), vectors, compute_pivot_distances(vectors, centroids))
        for vectors in (near_vectors, far_vectors)
    )
    _, scores, _ = queries.top(queries, 0, 5)
    assert (
        block.top(queries, 0, 5)[2] > 100
        and block.top(queries, 0, 5, floor=scores[-1])[2] == 0
    )
    assert queries.top(queries, 0, 5, floor=scores[-1])[1].tolist() == scores.tolist()


@pytest.mark.parametrize("largest", [127, 128, 2**15, 2**31])
def test_scores_are_exact_at_integer_type_boundaries(largest):
    vectors = np.array([[largest, 1], [largest, 1], [-largest, 0]])
    block = Block.of(np.arange(3), vectors, compute_pivot_distances(vectors, vectors))
    assert block.top(block, 0, 2)[1].tolist() == [largest**2 + 1, -(largest**2)]


def test_search_handles_invalid_ragged_and_duplicate_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [3e38, 1.0]]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)
    ] + [(None, [1.0, 1.0], 1)]
    rows += [(1, [1.0, -0.001], 1), (2, [1.0], None), (2, [1.0], None), (3, [], 1)]
    assert search(spark, rows, 5) == [
        *[(1, 1, 2, 65536), (1, 2, 2, 65536), (1, 3, 3, 0)],
        *[(2, 1, 1, 65536)] * 2,
        *[(2, 2, 3, 0)] * 2,
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert search(spark, rows, 5) == []
