"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a uniformly distributed unsigned 64-bit hash of each ordered pair of integers."""
    mixed = left.astype(np.uint64, copy=False) * _GOLDEN + np.asarray(right).astype(
        np.uint64, copy=False
    )
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start`` to ``start + length - 1`` of every span."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each row of a ragged array or matrix as a binary value, which Spark transfers much faster than arrays."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).ravel())
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def from_binary(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (a zero-copy view) and offsets of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def binary_to_matrix(column: pa.Array, dtype: np.dtype | type | str) -> np.ndarray:
    return from_binary(column, dtype)[0].reshape(len(column), -1)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column without nulls to a matrix of ``width`` columns, right-padding shorter lists with zeros."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix
