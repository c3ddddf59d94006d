"""Train an attention model on a corpus and score each text with both that model and a unigram baseline."""

import copy
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import from_binary, to_binary
from wattledger.llm.attention import Adagrad, Architecture, AttentionModel
from wattledger.llm.subwords import default_tokenizer_path, load_encoder
from wattledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_bytes,
    sum_over_partitions,
)
from wattledger.llm.unigrams import PARTIAL_SCHEMA, UnigramModel
from wattledger.llm.words import Words
from wattledger.operators.staging import stage

# Training is a single epoch split into phases, each with a percentage range of the texts and a learning rate.
# Parameter averaging works poorly when starting from random weights, so the early phases are short.
PHASE_BOUNDS = (0, 5, 25, 100)
PHASE_RATES = (0.2, 0.1, 0.05)


def score_corpus(
    documents: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train on every ``text`` that is not ``held_out``, then score all texts. ASCII letters are lowercased.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens`` (words plus an end token), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under the add-one smoothed unigram
    model), ``score`` (log10 probability under the attention model) and ``n_subwords`` (number of subword ids scored,
    including the end token).

    A null text is treated as empty, so only its end token is scored. A null ``held_out`` is treated as false. Rows
    with null or duplicate ids are still trained on and scored individually. With no training texts, both models
    remain untrained.
    """
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    texts = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    baseline = UnigramModel.count(texts.filter("NOT held_out"))
    encoded = stage(
        _encode(texts, baseline, tokenizer_path).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "ids",
    )

    model = train_model(
        encoded.filter("NOT held_out"),
        load_encoder(tokenizer_path).vocabulary_size,
        architecture,
    )
    scores = score_ids(encoded.select("row", "doc_id", "held_out", "ids"), model)
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return scores.join(baseline.finish(encoded, "row"), "row").select(*columns)


def train_model(
    texts: DataFrame, vocabulary_size: int, architecture: Architecture = Architecture()
) -> AttentionModel:
    """Train for one epoch on the subword ``ids``, assigning each text to a phase by hashing its ``doc_id``.

    In each phase, every task trains a model replica on its partition. Replicas are averaged, weighted by token count.
    """

    def count_ids(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocabulary_size + 1)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], subword_id_dtype(vocabulary_size))[0],
                minlength=len(counts),
            )
            counts[-1] += len(batch)
        return counts

    model = AttentionModel(
        sum_over_partitions(texts.select("ids"), count_ids, vocabulary_size + 1),
        architecture,
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    for (start, end), learning_rate in zip(pairwise(PHASE_BOUNDS), PHASE_RATES):
        broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
        phase_texts = texts.filter(hash_bucket.between(start, end - 1)).select("ids")
        model.parameters += _compute_mean_update(
            phase_texts, broadcast_model, learning_rate, len(model.parameters)
        )
        broadcast_model.destroy()
    return model


def score_ids(texts: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace each row's subword ``ids`` with their log10 probability (``score``) and count (``n_subwords``)."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    texts = texts.drop("score", "n_subwords")

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "ids"):
            ids, offsets = from_binary(
                batch["ids"], subword_id_dtype(broadcast_model.value.end_id)
            )
            yield *batch.drop_columns("ids").columns, broadcast_model.value.score(
                ids, offsets
            ), np.diff(offsets) + 1

    return map_batches(
        texts,
        score_batches,
        texts.drop("ids").schema.add("score", "double").add("n_subwords", "long"),
    )


def subword_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the NumPy dtype used to pack subword ids into a binary column."""
    return np.min_scalar_type(vocabulary_size)


def _encode(texts: DataFrame, baseline: UnigramModel, tokenizer_path: str) -> DataFrame:
    """Tokenize each text once and encode it for both models."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        baseline.frequent_words()
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text"):
            encoder = load_encoder(tokenizer_path)
            words = Words.of(batch["text"], lower=True)
            ids, offsets = encoder.encode_words(words)
            ids = to_binary(
                ids.astype(subword_id_dtype(encoder.vocabulary_size)), offsets
            )
            yield batch["doc_id"], batch[
                "held_out"
            ], ids, *broadcast_vocabulary.value.look_up(words)

    return map_batches(
        texts,
        encode_batches,
        f"doc_id long, held_out boolean, ids binary, {PARTIAL_SCHEMA}",
    )


def _compute_mean_update(
    texts: DataFrame, broadcast_model: Broadcast, learning_rate: float, n_params: int
) -> np.ndarray:
    def train_partition(batches: Batches) -> np.ndarray:
        model = copy.deepcopy(broadcast_model.value)
        n_tokens = 0
        optimizer = Adagrad(model, learning_rate)
        for batch in rebatch_by_bytes(batches, "ids"):
            ids, offsets = from_binary(batch["ids"], subword_id_dtype(model.end_id))
            optimizer.learn(ids, offsets)
            n_tokens += len(ids) + len(batch)
        return (
            np.append(model.parameters - broadcast_model.value.parameters, 1.0)
            * n_tokens
        )

    weighted_sum = sum_over_partitions(texts, train_partition, n_params + 1)
    return (weighted_sum[:-1] / max(weighted_sum[-1], 1)).astype(np.float32)
