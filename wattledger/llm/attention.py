"""A causal self-attention language model in NumPy, small enough to train on and score every token of a corpus.

It has token and position embeddings and one attention head with a residual connection. With a single head, the query
and key projections only appear as a product, so they are fused into one matrix. The softmax is factored as in Goodman,
"Classes for Fast Maximum Entropy Training" (2001): the network predicts a token's frequency class, and smoothed corpus
counts give the token's probability within that class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from wattledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Logits are in bits. Clipping to this limit prevents softmax overflow and is cheaper than subtracting the row maximum.
_LOGIT_LIMIT = 40.0
# NumPy only vectorises exp2 on some CPUs. On the others exp is twice as fast, so logits are scaled to nats.
_HAS_FAST_EXP2 = any(
    "baseline" not in loop["current"]
    for loop in opt_func_info("^exp2$").get("exp2", {}).values()
)
_EXP, _UNITS_PER_BIT = (np.exp2, 1.0) if _HAS_FAST_EXP2 else (np.exp, log(2))
# Positions per chunk in the output layer, sized so that a chunk stays in the CPU cache while it is processed.
_OUTPUT_ROWS = 768


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each window has ``window`` tokens. The last ``stride`` are scored and the rest overlap the previous window.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 64
    batch_windows: int = 96


class _Activations(NamedTuple):
    """Forward-pass activations by window and position. The attention weights are ``attention * attention_scale``.

    The softmax is left unnormalised because its rows are the widest; the scale is applied to narrower arrays instead.
    """

    inputs: np.ndarray
    current: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """Single-head attention model. All weights are in the flat vector ``parameters`` so that models can be averaged."""

    def __init__(
        self,
        token_counts: np.ndarray,
        architecture: Architecture = Architecture(),
        seed: int = 0,
    ) -> None:
        """Initialise close to the unigram model. ``token_counts`` has a count per id, then the end token's count."""
        self.architecture = architecture
        self.end_id = len(token_counts) - 1
        self.padding_id = len(token_counts)
        unigram_probs = (token_counts + 1) / (token_counts + 1).sum()
        classes = _assign_frequency_classes(unigram_probs, architecture.classes)
        class_priors = np.bincount(classes, unigram_probs)
        self._class_of = np.append(classes, 0)
        self._log_shares = np.append(np.log10(unigram_probs), 0)
        self._class_shares = class_priors.astype(np.float32)

        width = architecture.width
        window = architecture.window
        stride = architecture.stride
        self._causal_mask = np.tri(stride, window, window - stride, np.float32)
        self._shapes = [
            (self.padding_id + 1, width),
            (window, width),
            (width, width),
            (width, width),
            (width, len(class_priors)),
        ]
        self._ends = lengths_to_offsets(
            [prod(shape) for shape in self._shapes]
        ).tolist()
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._ends[-1])
            .astype(np.float32)
        )

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of ``window`` + 1 ids and the index of each window's source text.

        Every token of a text, including the end token, is among the last ``stride`` ids of exactly one window. Texts
        are padded on both sides, so no window crosses into another text.
        """
        window = self.architecture.window
        stride = self.architecture.stride
        lengths = np.diff(offsets) + 1
        n_windows = -(-lengths // stride)
        left_pad = window + 1 - stride
        run_lengths = np.column_stack(
            [
                np.full_like(n_windows, left_pad),
                lengths - 1,
                n_windows * stride - lengths + 1,
            ]
        ).ravel()
        is_token = np.tile([False, True, False], len(n_windows)).repeat(run_lengths)
        padded = np.full(len(is_token), self.padding_id, np.int32)
        padded[is_token] = ids
        padded[lengths_to_offsets(run_lengths)[2::3]] = self.end_id
        text_indices = offsets_to_row_indices(lengths_to_offsets(n_windows))
        window_starts = np.arange(len(text_indices)) * stride + text_indices * left_pad
        return (
            np.lib.stride_tricks.sliding_window_view(padded, window + 1)[window_starts],
            text_indices,
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end token."""
        windows, text_indices = self.windows(ids, offsets)
        scores = [
            _row_sums(self.log_probabilities(batch)) for batch in self.batches(windows)
        ]
        return np.bincount(text_indices, np.concatenate(scores))

    def batches(self, windows: np.ndarray) -> list[np.ndarray]:
        batch_size = self.architecture.batch_windows
        return [
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        ]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the conditional log10 probabilities of each window's last ``stride`` ids, with 0 for padding."""
        targets = windows[:, -self.architecture.stride :].astype(np.intp).ravel()
        chunks = self._class_odds(
            _flatten_to_2d(self._attend(windows).hidden), self._class_of.take(targets)
        )
        prob_ratios = np.concatenate(
            [
                odds.take(target_indices) / totals
                for _, odds, totals, target_indices in chunks
            ]
        )
        log_probs = self._log_shares.take(targets) + np.log(prob_ratios) / np.log(10)
        log_probs[targets == self.padding_id] = 0
        return log_probs.reshape(len(windows), -1)

    def gradient(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradient of the windows' negative log2 likelihood.

        Returns the distinct input ids, an embedding gradient for each, and a flat gradient for all other parameters.
        """
        _, _, query, value, _ = self._matrices()
        acts = self._attend(windows)
        stride = self.architecture.stride
        targets = windows[:, -stride:].astype(np.intp).ravel()
        d_hidden, d_output = self._output_gradient(_flatten_to_2d(acts.hidden), targets)
        d_value = _flatten_to_2d(acts.context).T @ d_hidden

        d_context = (d_hidden @ value.T.copy()).reshape(acts.context.shape)
        d_context *= acts.attention_scale
        d_inputs = acts.attention.swapaxes(1, 2) @ d_context
        d_context *= log(2) / _UNITS_PER_BIT
        d_scores = d_context @ acts.keys
        d_scores -= _broadcast_rows(
            _row_sums(np.multiply(d_context, acts.context, out=acts.context)), d_scores
        )
        d_scores *= acts.attention
        d_inputs += d_scores.swapaxes(1, 2) @ acts.queries
        d_queries = _flatten_to_2d(d_scores @ acts.inputs)
        d_query = _flatten_to_2d(acts.current).T @ d_queries * _UNITS_PER_BIT
        d_hidden += d_queries @ (query * _UNITS_PER_BIT).T.copy()
        d_inputs[:, -stride:] += d_hidden.reshape(acts.current.shape)

        ids, d_embedding = _sum_by_id(windows[:, :-1].ravel(), _flatten_to_2d(d_inputs))
        return (
            ids,
            d_embedding,
            np.concatenate(
                [d_inputs.sum(axis=0), d_query, d_value, d_output], axis=None
            ),
        )

    def split(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a vector laid out like ``parameters`` into views of the embedding matrix and the remaining values."""
        return vector[: self._ends[1]].reshape(self._shapes[0]), vector[self._ends[1] :]

    def _matrices(self) -> list[np.ndarray]:
        parts = (self.parameters[start:end] for start, end in pairwise(self._ends))
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _attend(self, windows: np.ndarray) -> _Activations:
        embedding, position, query, value, _ = self._matrices()
        inputs = embedding.take(windows[:, :-1], axis=0)
        inputs += position
        current = inputs[:, -self.architecture.stride :].copy()
        keys = inputs.swapaxes(1, 2).copy()
        queries = (_flatten_to_2d(current) @ (query * _UNITS_PER_BIT)).reshape(
            current.shape
        )
        attention = _exp_in_place(queries @ keys)
        attention *= self._causal_mask
        scale = _broadcast_rows(1 / _row_sums(attention), queries)
        context = attention @ inputs
        context *= scale
        hidden = (_flatten_to_2d(context) @ value).reshape(current.shape)
        hidden += current
        return _Activations(
            inputs, current, keys, queries, attention, scale, context, hidden
        )

    def _class_odds(self, hidden: np.ndarray, classes: np.ndarray) -> Iterator[tuple]:
        """Yield each chunk's slice, odds (exponentiated logits), normalising totals and flat indices of ``classes``.

        A class probability is ``prior * odds / total``.
        """
        output = (
            self.parameters[self._ends[-2] :].reshape(self._shapes[-1]) * _UNITS_PER_BIT
        )
        for chunk in _chunk_slices(len(hidden)):
            odds = _exp_in_place(hidden[chunk] @ output)
            yield chunk, odds, odds @ self._class_shares, _row_starts(
                *odds.shape
            ) + classes[chunk]

    def _output_gradient(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        output = self._matrices()[-1]
        priors = self._class_shares
        classes = self._class_of.take(targets)
        weights_t = (output * priors).T.copy()
        target_priors = priors.take(classes)
        is_token = targets != self.padding_id
        d_hidden = np.empty_like(hidden)
        d_weights_t = np.zeros_like(weights_t)
        for chunk, errors, totals, target_indices in self._class_odds(hidden, classes):
            errors.ravel()[target_indices] -= totals / target_priors[chunk]
            scale = _broadcast_rows(is_token[chunk] / totals, hidden[chunk])
            np.multiply(errors @ weights_t, scale, out=d_hidden[chunk])
            scale *= hidden[chunk]
            d_weights_t += errors.T @ scale
        return d_hidden, d_weights_t.T * priors


class Adagrad:
    """Adagrad optimiser that trains a model in place on shuffled batches of windows, with sparse embedding updates."""

    def __init__(self, model: AttentionModel, learning_rate: float) -> None:
        self._model = model
        self._rate = np.float32(learning_rate)
        self._squares = np.ones_like(model.parameters)
        self._random = np.random.default_rng(0)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        embedding, dense_params = self._model.split(self._model.parameters)
        embedding_sum_sq, dense_sum_sq = self._model.split(self._squares)
        windows, _ = self._model.windows(ids, offsets)
        for batch in self._model.batches(
            windows.take(self._random.permutation(len(windows)), axis=0)
        ):
            row_ids, d_embedding, d_dense = self._model.gradient(batch)
            sum_sq = embedding_sum_sq.take(row_ids, axis=0) + d_embedding**2
            _put_rows(embedding_sum_sq, row_ids, sum_sq)
            _put_rows(
                embedding,
                row_ids,
                embedding.take(row_ids, axis=0)
                - self._rate * d_embedding / np.sqrt(sum_sq),
            )
            dense_sum_sq += d_dense**2
            dense_params -= self._rate * d_dense / np.sqrt(dense_sum_sq)


def _assign_frequency_classes(probs: np.ndarray, count: int) -> np.ndarray:
    """Bin tokens by frequency into classes of roughly equal probability. The most frequent get a class each."""
    order = np.argsort(-probs, kind="stable")
    cdf = np.concatenate(([0], np.cumsum(probs[order])))
    classes, start = np.zeros(len(probs), np.intp), 0
    for class_id in range(1, count):
        start = max(
            start + 1,
            np.searchsorted(
                cdf, cdf[start] + (1 - cdf[start]) / (count - class_id + 1)
            ),
        )
        if start >= len(probs):
            break
        classes[order[start:]] = class_id
    return classes


def _chunk_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _OUTPUT_ROWS) for start in range(0, count, _OUTPUT_ROWS)
    ]


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    limit = _LOGIT_LIMIT * _UNITS_PER_BIT
    if max(logits.max(), -logits.min()) > limit:
        np.clip(logits, -limit, limit, out=logits)
    return _EXP(logits, out=logits)


@lru_cache(maxsize=8)
def _row_starts(rows: int, width: int) -> np.ndarray:
    return np.arange(rows) * width


# NumPy is slow at looping over short rows, so the helpers below use one flat loop or a matrix product instead.


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    return _flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)


def _broadcast_rows(per_row: np.ndarray, like: np.ndarray) -> np.ndarray:
    return per_row.repeat(like.shape[-1]).reshape(like.shape)


def _put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))


def _sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by id and return the distinct ids with the sum of each group."""
    # View column pairs as complex numbers to add two columns per operation.
    packed = (
        rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sorted_ids, width = np.sort(ids), packed.shape[1]
    distinct_ids = sorted_ids[run_offsets(sorted_ids)[:-1]].astype(np.intp)
    id_to_row = np.empty(distinct_ids[-1] + 1, np.intp)
    id_to_row[distinct_ids] = np.arange(len(distinct_ids))
    flat_indices = (
        np.arange(len(distinct_ids) * width)
        .reshape(-1, width)
        .take(id_to_row.take(ids), axis=0)
    )
    sums = np.zeros(len(distinct_ids) * width, packed.dtype)
    np.add.at(sums, flat_indices.ravel(), packed.ravel())
    return distinct_ids, sums.view(rows.dtype).reshape(len(distinct_ids), -1)
