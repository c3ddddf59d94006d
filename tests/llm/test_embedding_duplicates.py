"""Test lattice hashing against a brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import embeddings, reference_component_roots
from tests.support import collect_sorted_rows
from wattledger.llm import embedding_duplicates
from wattledger.llm.embedding_duplicates import find_similar_embeddings
from wattledger.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_points


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    actual = nearest_points(points)
    assert (
        len(NEIGHBOUR_STEPS) == 240
        and (actual.sum(axis=1) % 2 == 0).all()
        and (actual % 1 == actual[:, :1] % 1).all()
    )
    assert ((points - actual) @ NEIGHBOUR_STEPS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("count", [1000, 10**7])
def test_hashing_meets_recall_at_threshold_with_few_false_positives(count):
    rng = np.random.default_rng(1)
    queries, unrelated = unit(rng.normal(size=(2, 1000, 64)))
    orthogonal = unit(
        unrelated - (unrelated * queries).sum(axis=1, keepdims=True) * queries
    )
    lattice = LatticeHash(64, count, 0.93, recall=0.99)
    vectors = (queries, 0.93 * queries + np.sqrt(1 - 0.93**2) * orthogonal, unrelated)
    probe_keys, similar_keys, unrelated_keys = (
        lattice.keys(batch, np.zeros(1000, int)) for batch in vectors
    )
    assert (probe_keys == similar_keys[:, :, :1]).any(axis=(1, 2)).mean() >= 0.975
    assert (probe_keys == similar_keys[:, :, :1]).sum() > 1.5 * (
        probe_keys[:, :, 0] == similar_keys[:, :, 0]
    ).sum()
    assert (probe_keys == unrelated_keys[:, :, :1]).any(axis=(1, 2)).mean() <= 0.03


@pytest.mark.parametrize("block_vectors", [512, 40])
def test_neighbour_counts_and_components_match_brute_force(
    spark, monkeypatch, block_vectors
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block_vectors)
    monkeypatch.setattr(embedding_duplicates, "CROWDED_CELL", block_vectors // 8)
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + rng.normal(size=(200, 32)) * rng.uniform(
        0, 0.4, (200, 1)
    )
    random_walk = rng.normal(size=32) + np.cumsum(rng.normal(0, 0.3, (60, 32)), axis=0)
    dense_with_outliers = (
        rng.normal(size=32)
        + rng.normal(size=(150, 32)) * np.repeat([0.05, 0.35], [145, 5])[:, None]
    )
    vectors = np.vstack(
        [
            cluster,
            random_walk,
            dense_with_outliers,
            np.tile(cluster[:2], (60, 1)),
            rng.normal(size=(200, 32)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(np.float64)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_component_roots(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    actual = collect_sorted_rows(
        find_similar_embeddings(embeddings(spark, rows), recall=1 - 1e-7)
    )
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    tile_counts = []
    original_compare = embedding_duplicates._compare

    def compare_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_compare", compare_spy)
    vectors = 1 + np.random.default_rng(3).normal(0, 0.05, (3000, 32))
    result_df = find_similar_embeddings(
        embeddings(spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())])
    )
    assert collect_sorted_rows(result_df) == [
        (n, 2999, 0, n == 0) for n in range(3000)
    ] and tile_counts == [0]


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (n, vector, 1)
        for n, (vector, _) in enumerate(product(invalid_vectors, "ab"), 10)
    ]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    similar_rows = [(1, [3e38, 0.0], 1), (2, [1e-40, 0.0], 1), (2, [1e-40, 0.0], 1)]
    assert collect_sorted_rows(
        find_similar_embeddings(
            embeddings(spark, [*rows, *similar_rows, (None, [1.0, 0.0], 1)])
        )
    ) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in rows),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_similar_embeddings(embeddings(spark, [])).isEmpty()
