"""Test the attention model's numerical correctness and check corpus scores against reference token counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, words_of
from tests.support import get_executed_plan, collect_sorted_rows
from wattledger.llm import attention, unigrams
from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.attention import Adagrad, Architecture, AttentionModel
from wattledger.llm.lm_scoring import score_corpus

SMALL_ARCHITECTURE = Architecture(
    width=6, window=8, stride=5, classes=7, batch_windows=4
)


@pytest.fixture
def model() -> AttentionModel:
    model = AttentionModel(np.arange(21.0) ** 2, SMALL_ARCHITECTURE)
    model.parameters = model.parameters.astype(np.float64) * 6
    return model


def test_gradients_match_finite_differences(model):
    windows, _ = model.windows(
        np.random.default_rng(0).integers(0, 20, 23), np.array([0, 9, 9, 23])
    )
    ids, d_embedding, d_others = model.gradient(windows)
    gradient = np.zeros_like(model.parameters)
    embedding_grad, other_grads = model.split(gradient)
    embedding_grad[ids], other_grads[:] = d_embedding, d_others

    def perturbed_loss(index: int, step: float) -> float:
        model.parameters[index] += step
        loss = -model.log_probabilities(windows).sum() * math.log2(10)
        model.parameters[index] -= step
        return loss

    numerical_gradient = [
        (perturbed_loss(i, 1e-6) - perturbed_loss(i, -1e-6)) / 2e-6
        for i in range(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("stretch", [1, 10])
def test_exp_and_exp2_match_even_with_clipped_logits(model, monkeypatch, stretch):
    model.parameters *= stretch
    windows, _ = model.windows(
        np.random.default_rng(0).integers(0, 20, 23), np.array([0, 9, 9, 23])
    )

    def compute_outputs(exp_fn: np.ufunc, units_per_bit: float) -> np.ndarray:
        monkeypatch.setattr(attention, "_EXP", exp_fn)
        monkeypatch.setattr(attention, "_UNITS_PER_BIT", units_per_bit)
        return np.concatenate(
            [model.log_probabilities(windows), *model.gradient(windows)], axis=None
        )

    assert compute_outputs(np.exp, math.log(2)) == pytest.approx(
        compute_outputs(np.exp2, 1.0), rel=1e-7, abs=1e-7
    )


def test_probabilities_sum_to_one_and_ignore_future_tokens(model):
    windows = np.tile(np.arange(9), (21, 1))
    windows[:, 6] = np.arange(21)
    log_probs = model.log_probabilities(windows)
    assert (10 ** log_probs[:, 2]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :2], log_probs[0, :2]) and not np.allclose(
        log_probs[:, 4], log_probs[0, 4]
    )


def test_windows_overlap_but_score_each_token_once(model):
    sequences = [list(range(length)) for length in (0, 4, 5, 17)]
    ids = np.array(sum(sequences, []))
    offsets = lengths_to_offsets(list(map(len, sequences)))
    windows, doc_indices = model.windows(ids, offsets)
    for doc_index, tokens in enumerate(sequences):
        doc_windows = windows[doc_indices == doc_index]
        assert [
            token for token in doc_windows[:, -5:].ravel() if token != model.padding_id
        ] == [*tokens, model.end_id]
        assert (doc_windows[1:, :4] == doc_windows[:-1, 5:]).all() and (
            doc_windows[0, :4] == model.padding_id
        ).all()
    assert model.score(ids, offsets)[3] == pytest.approx(
        model.score(np.arange(17), np.array([0, 17]))[0]
    )


def test_attention_learns_dependencies_beyond_previous_token():
    def make_periodic_sequences(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.tile(np.random.default_rng(seed).integers(0, 8, (count, 3)), 20).ravel(),
            np.arange(count + 1) * 60,
        )

    model = AttentionModel(np.array([100.0] * 8 + [10.0]))
    Adagrad(model, 0.2).learn(*make_periodic_sequences(0, 12_000))
    assert (
        -model.score(*make_periodic_sequences(1, 100)).mean() / 61 < math.log10(8) / 3
    )


@pytest.mark.parametrize("frequent_words", [2**18, 3])
def test_base_scores_are_exact_and_model_prefers_training_word_order(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", frequent_words)
    rng = random.Random(0)
    words = "The cat sat on a warm mat and then the dog ran home".split() * 20
    rows = [(n, f"{' '.join(words)} {random_text(rng, 3)}") for n in range(600)] + list(
        enumerate(EDGE_CASE_TEXTS, 600)
    )
    rows += [
        (None, "no id"),
        rows[0],
        (-1, " ".join(words)),
        (-2, " ".join(rng.sample(words, len(words)))),
    ]
    rows += [(-3, None), (-4, f"{random_text(rng, 30_000)} {rows[5][1]}")]
    scores = score_corpus(documents(spark, rows), F.col("doc_id") < 0).collect()

    tokens_by_id = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in rows
    }
    train_counts = Counter(
        token
        for doc_id, _ in rows
        if (doc_id or 0) >= 0
        for token in tokens_by_id[doc_id]
    )
    total_tokens = train_counts.total()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        token_counts = [train_counts[token] for token in tokens_by_id[row.doc_id]]
        assert row[1:5] == (
            (row.doc_id or 0) < 0,
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(train_counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert -math.inf < row.score < 0
    scores_by_id = {row.doc_id: row for row in scores}
    assert scores_by_id[-1].score > scores_by_id[-1].base_score > scores_by_id[-2].score


def test_rare_words_are_read_only_once(spark):
    scores_df = score_corpus(
        documents(spark, [(1, "a b"), (2, "b c")]), F.col("doc_id") == 2
    )
    assert (
        len(re.findall("ReadSchema: .*rare_words", get_executed_plan(scores_df))) == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, rows):
    scores_df = score_corpus(documents(spark, rows), F.lit(True))
    assert collect_sorted_rows(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(3, 0, 0, 0.0)] * len(rows)
