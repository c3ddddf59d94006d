"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.files import scratch_scope
from wattledger.functions.columns import ColumnOrName
from wattledger.llm.arrays import (
    hash_pairs,
    from_binary,
    offsets_to_row_indices,
    run_offsets,
)
from wattledger.llm.tasks import Batches, rebatch_by_bytes, sum_over_partitions
from wattledger.llm.words import Words
from wattledger.operators.joins import lookup_join
from wattledger.operators.sizes import get_table_size
from wattledger.operators.staging import stage
from wattledger.shipping import ship_library

MIN_SCORE = 0.5

# Feature vector layout: word n-grams, word-shape n-grams, then thermometer-encoded length and repetition.
WORD_SLOTS = 2**18
SHAPE_SLOTS = 2**12
PROFILE_STEPS = 20
SLOTS = WORD_SLOTS + SHAPE_SLOTS + 3 * PROFILE_STEPS
_SLOT_INDEX_BITS = SLOTS.bit_length()

# A word's shape is a bitmask of the character classes it contains. Any other byte counts as a lowercase letter.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+<=>^`~",
    "/@[\\]_{|}",
)
_REPEAT_BIT = 1 << len(_CHARACTER_CLASSES)
_CHARACTER_CLASS_BITS = np.array(
    [
        next(
            (
                1 << bit
                for bit, char_class in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in char_class
            ),
            1,
        )
        for byte in range(256)
    ],
    np.uint8,
)


class SparseFeatures(NamedTuple):
    """Sparse vectors in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``slots`` and ``values``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal hyperparameters and update rule.

    The state has shape (2, SLOTS) and holds the adjusted gradient sums and the squared gradient sums.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    passes: int = 3
    examples_per_task: int = 10_000

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_grad_sums = state
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        grad_sums, sq_grad_sums = active_state = state.take(slots, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        state[1, slots] = new_sq_grad_sums = sq_grad_sums + gradient**2
        state[0, slots] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature slot."""

    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for each full text. Null is scored as an empty string."""
        sc = SparkContext.getOrCreate()
        ship_library(sc)
        weights = sc.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_quality(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_arrays:
                batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text")
                yield pa.array(
                    np.concatenate(
                        [
                            _predict(weights.value, featurise(batch["text"]))
                            for batch in batches
                        ]
                    )
                )
            # Release unused Arrow memory: the worker may stay idle for many stages while the JVM needs it.
            pa.default_memory_pool().release_unused()

        return predict_quality(text)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, optimizer: FtrlOptimizer = FtrlOptimizer()
) -> QualityModel:
    """Train on the ``text`` of every document that has a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    In each epoch, every task trains on its partition starting from the broadcast state, and the resulting states are
    averaged. Null ids and other label values are ignored, and multiple labels for a document are averaged. With no
    training examples, every text scores 0.5.
    """
    spark = documents.sparkSession
    state = np.zeros((2, SLOTS))
    with scratch_scope(spark):
        examples = _shuffle_training_examples(
            documents, labels, optimizer.examples_per_task
        )
        num_examples = get_table_size(examples).rows
        for _ in range(optimizer.passes if num_examples else 0):
            broadcast_state = spark.sparkContext.broadcast(state)
            state = (
                _run_training_epoch(examples, broadcast_state, optimizer) / num_examples
            )
            broadcast_state.destroy()
    return QualityModel(optimizer.weights(state))


def featurise(texts: pa.Array) -> SparseFeatures:
    """Extract hashed unigrams and bigrams of words and word shapes, plus length and repetition features.

    Shape and repetition features let the model detect all-caps text, symbol noise and repeated phrases in unseen words.
    An n-gram's value is the square root of its relative frequency, which normalizes for text length.
    """
    words = Words.of(texts)
    row_idx = offsets_to_row_indices(words.offsets)
    lengths = np.diff(words.offsets)
    unigrams, bigrams = _ngram_counts(words.hashes[words.codes], row_idx, 0, WORD_SLOTS)
    ngram_groups = (
        unigrams,
        bigrams,
        *_ngram_counts(_shapes(words, row_idx), row_idx, WORD_SLOTS, SHAPE_SLOTS),
    )
    feature_groups = [
        (keys, np.sqrt(counts / lengths[keys >> _SLOT_INDEX_BITS]))
        for keys, counts in ngram_groups
    ]

    distinct_counts = (
        np.bincount(keys >> _SLOT_INDEX_BITS, minlength=len(texts))
        for keys, _ in (unigrams, bigrams)
    )
    repetition_ratios = (
        1 - (count + 1 + order) / (lengths + 1)
        for order, count in enumerate(distinct_counts)
    )
    feature_groups.append(
        _thermometer_encode(
            np.column_stack([1 - np.log2(lengths + 1) / 10, *repetition_ratios])
        )
    )

    keys, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return SparseFeatures(
        keys & (2**_SLOT_INDEX_BITS - 1),
        values[order],
        run_offsets(keys >> _SLOT_INDEX_BITS),
    )


def _shapes(words: Words, row_idx: np.ndarray) -> np.ndarray:
    """Return each word's character-class bitmask, with an extra bit set if it repeats the previous word."""
    vocab_bytes, offsets = from_binary(words.vocabulary, np.uint8)
    shapes = np.bitwise_or.reduceat(_CHARACTER_CLASS_BITS[vocab_bytes], offsets[:-1])[
        words.codes
    ]
    shapes[1:][
        (words.codes[1:] == words.codes[:-1]) & (row_idx[1:] == row_idx[:-1])
    ] |= _REPEAT_BIT
    return shapes.astype(np.uint64)


def _ngram_counts(
    tokens: np.ndarray, row_idx: np.ndarray, first_slot: int, num_slots: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield packed (row, slot) keys and counts for unigrams, then bigrams, each hashed into half of ``num_slots``."""
    is_same_row = row_idx[1:] == row_idx[:-1]
    ngrams_by_order = (
        (tokens, row_idx),
        (hash_pairs(tokens[:-1], tokens[1:])[is_same_row], row_idx[1:][is_same_row]),
    )
    slots_per_order = num_slots // 2
    for order, (hashes, ngram_rows) in enumerate(ngrams_by_order):
        keys = np.sort(
            (ngram_rows << _SLOT_INDEX_BITS)
            + (hashes.view(np.int64) & (slots_per_order - 1))
            + (first_slot + order * slots_per_order)
        )
        offsets = run_offsets(keys)
        yield keys[offsets[:-1]], np.diff(offsets)


def _thermometer_encode(metrics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emit a feature for each threshold in [0, 1) a metric reaches. The first is always set and acts as the intercept."""
    meets_threshold = (
        metrics.clip(0, 1)[:, :, None] >= np.arange(PROFILE_STEPS) / PROFILE_STEPS
    )
    row_idx, step_idx = np.nonzero(meets_threshold.reshape(len(metrics), -1))
    return (row_idx << _SLOT_INDEX_BITS) + step_idx + WORD_SLOTS + SHAPE_SLOTS, np.full(
        len(row_idx), 0.5
    )


def _shuffle_training_examples(
    documents: DataFrame, labels: DataFrame, examples_per_task: int
) -> DataFrame:
    """Return the labelled texts in a deterministic pseudo-random order, since sorted input biases online learning."""
    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labels = stage(labels, "labels")
    examples = lookup_join(
        documents.select("doc_id", "text"), labels, ["doc_id"], ["text"]
    )
    num_partitions = get_table_size(labels).rows // examples_per_task + 1
    shuffle_key = F.xxhash64("doc_id", "text")
    examples = examples.repartitionById(
        num_partitions, F.pmod(shuffle_key, F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions(shuffle_key)
    return stage(examples.select("text", "label"), "examples")


def _run_training_epoch(
    examples: DataFrame, initial_state: Broadcast, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train on each partition and return the sum of the final states, weighted by example count."""

    def train_partition(batches: Batches) -> np.ndarray:
        state = initial_state.value.copy()
        num_examples = 0
        for batch in rebatch_by_bytes(batches, "text"):
            slots, values, offsets = featurise(batch["text"])
            for (start, end), label in zip(
                pairwise(offsets), batch["label"].to_pylist()
            ):
                optimizer.learn(state, slots[start:end], values[start:end], label)
            num_examples += len(batch)
        return state.ravel() * num_examples

    return sum_over_partitions(examples, train_partition, 2 * SLOTS).reshape(2, SLOTS)


def _predict(weights: np.ndarray, features: SparseFeatures) -> np.ndarray:
    return _sigmoid(
        np.add.reduceat(
            weights[features.slots] * features.values, features.offsets[:-1]
        )
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
