"""Tests for the quality classifier's updates, features and edge cases. Low-quality texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_sorted_rows
from wattledger.llm.quality import FtrlOptimizer, featurise, train_quality_model

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.5, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.5
            else -(z[i] - math.copysign(0.5, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for _ in range(200):
        indices, values = rng.choice(6, 3, replace=False), rng.random(3)
        label = int(0 in indices)
        optimizer.learn(state, indices, values, label)
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, x in zip(indices, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += (error * x) ** 2
    assert optimizer.weights(state) == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_features_are_independent_of_batching():
    texts = ["a b a", "a", *EDGE_CASE_TEXTS, "b B b b!"]
    indices, values, offsets = featurise(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        unbatched = featurise(pa.array([text], pa.string()))
        assert (np.diff(unbatched.slots) > 0).all()
        assert (indices[start:end] == unbatched.slots).all() and (
            values[start:end] == unbatched.values
        ).all()


def test_model_learns_unigrams_bigrams_and_repetition_with_noisy_labels(spark):
    rng = random.Random(1)

    def make_text(doc_id: int) -> str:
        phrase = ["work hard", "hard work", "work hard", "buy pills", "work hard", ""][
            doc_id % 6
        ]
        return (
            " ".join(f"{random_text(rng, 1)} {phrase}" for _ in range(12))
            if phrase
            else f"{random_text(rng, 3)} " * 12
        )

    rows = [(n, make_text(n)) for n in range(1200)]
    labels = [(n, 1 - n % 2) for n in range(900)] + [
        (0, 1),
        (1, 1),
        (900, None),
        (901, 7),
        (None, 0),
        (5000, 0),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "x")])
    model = train_quality_model(
        docs_df,
        table(spark, LABEL_SCHEMA, labels),
        FtrlOptimizer(examples_per_task=500),
    )
    held_out_scores = collect_sorted_rows(
        docs_df.filter("doc_id >= 900").select("doc_id", model.score("text"))
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in held_out_scores]
        )
        >= 0.98
    )

    edge_case_scores = collect_sorted_rows(
        documents(
            spark, enumerate([*EDGE_CASE_TEXTS, random_text(rng, 500_000)])
        ).select("doc_id", model.score("text"))
    )
    assert (
        all(0 <= score <= 1 for _, score in edge_case_scores)
        and edge_case_scores[0][1] == edge_case_scores[1][1] == edge_case_scores[2][1]
    )


def test_score_is_one_half_without_training_data(spark):
    docs_df = documents(spark, [(1, "a b")])
    model = train_quality_model(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert (
        collect_sorted_rows(docs_df.select(model.score("text"))) == [(0.5,)]
        and docs_df.limit(0).select(model.score("text")).isEmpty()
    )
