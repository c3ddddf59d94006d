"""Test near-duplicate text detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_roots,
    random_text,
    random_words,
    words_of,
)
from tests.support import collect_sorted_rows
from wattledger.llm import links, near_duplicates
from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.chosen_path import ChosenPath
from wattledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(words_of(text, lower=True))) for doc_id, text in rows
    ]
    pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = reference_component_roots((doc_id for doc_id, _ in rows), pairs)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return words


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with near duplicates above and below the similarity threshold.

    Also includes a chain of successive edits, exact duplicates, a shared passage, long texts and edge cases.
    """
    rng = random.Random(1)
    base_doc, shared_passage, chain_doc, long_doc = (
        random_words(rng, count) for count in (150, 60, 100, 40_000)
    )
    texts = [apply_random_edits(rng, base_doc, rng.randint(0, 8)) for _ in range(300)]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(40)]
    texts += [
        shared_passage + random_words(rng, rng.randint(1, 60)) for _ in range(120)
    ]
    texts += [random_words(rng, 30)] * 50 + [
        random_words(rng, rng.randint(1, 90)) for _ in range(100)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 200),
        long_doc[:20_000] + random_words(rng, 20_000),
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A  b\tC", "a b c", "É", "é"]
    )
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def test_components_match_brute_force(spark, corpus):
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, corpus))
    ) == brute_force_near_duplicates(corpus, 5)


def test_splitting_oversized_nodes_and_clusters_preserves_components(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 80)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(links, "LINKS_PER_TASK", 400)
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, corpus), shingle_words=4)
    ) == brute_force_near_duplicates(corpus, 4)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    words = random_words(random.Random(2), 200)
    texts = [
        " ".join(part)
        for part in (words[:100], words[:80], words[100:], words[100:179])
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[0]),
        (7, texts[2]),
        (7, "other"),
        (8, "OTHER"),
        (2, ""),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), shingle_words=1),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (None, None, True),
        (0, 0, True),
        *[(1, 0, False)] * 2,
        *[(2, 2, True)] * 2,
        (3, 3, True),
        *[(7, 2, False)] * 2,
        (8, 2, False),
    ]


def test_drop_near_duplicates_preserves_columns_on_empty_input(spark):
    empty_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert deduplicated_df.columns == empty_df.columns and deduplicated_df.isEmpty()


def test_chosen_path_meets_recall_at_threshold_and_separates_unrelated_sets():
    rng = np.random.default_rng(3)
    chosen_path = ChosenPath(0.8)
    num_pairs = 1500
    shingle_hashes = rng.integers(0, 2**64, (num_pairs, 100), np.uint64)
    shingle_sets = np.stack([shingle_hashes[:, :90], shingle_hashes[:, 10:]], axis=1)
    signatures = chosen_path.signatures(
        shingle_sets.ravel(), lengths_to_offsets([90] * 2 * num_pairs)
    )
    labels = chosen_path.join(signatures, *chosen_path.roots(2 * num_pairs))
    assert (labels[::2] == labels[1::2]).mean() >= 0.998
    assert len(set(labels)) >= num_pairs
