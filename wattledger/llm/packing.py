"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from wattledger.llm.subwords import default_tokenizer_path, load_encoder
from wattledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_rows,
    rebatch_by_bytes,
)
from wattledger.operators.staging import stage

SEQUENCE_LENGTH = 4096
END_ID = 1
_SEQUENCE_BITS = 32


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``eos_id``. Every row is treated as a
    separate document, even if its id is null or duplicated.
    """
    tokenizer_path = tokenizer_path or default_tokenizer_path()

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids, offsets = load_encoder(tokenizer_path).encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * capacity, lengths, to_binary(
                ids, lengths_to_offsets(lengths)
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 1024,
    lookahead: int = 2048,
    shard_tokens: int = 2**24,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, given a ``length`` of 1 to ``capacity``.

    Rows are randomly partitioned into shards of about ``shard_tokens`` tokens to avoid skew by source or id. Each shard
    is packed with at most ``open_bins`` open bins, in batches of ``lookahead`` rows sorted longest first. Duplicate
    rows are packed separately, and rows with a null or out-of-range length get nulls. Other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the shuffle keys so that a retried task sees the same rows in the same order.
    keyed_df = pieces.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.monotonically_increasing_id()).alias("turn"),
    )
    keyed_df = stage(keyed_df, "pieces")
    num_shards = (
        max(keyed_df.agg(F.sum("row.length")).first()[0] or 0, 0) // shard_tokens + 1
    )
    sharded_df = keyed_df.repartitionById(
        num_shards, F.pmod("turn", F.lit(num_shards)).cast("int")
    ).sortWithinPartitions("turn")

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins = OpenBins(
            capacity,
            open_bins,
            first_id=TaskContext.get().partitionId() << _SEQUENCE_BITS,
        )
        for batch in rebatch_by_rows(batches, lookahead):
            lengths = batch["length"].fill_null(0).to_numpy()
            assignments = [(None, None)] * len(lengths)
            for row_idx in np.argsort(-lengths, kind="stable").tolist():
                if 1 <= (length := int(lengths[row_idx])) <= capacity:
                    assignments[row_idx] = bins.place(length)
            yield *batch.columns, *zip(*assignments)

    rows_df = sharded_df.select("row.*")
    return map_batches(
        rows_df,
        pack_partition,
        StructType(
            [*rows_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.aggregate(
                sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


class OpenBins:
    """Best-fit bin packer that keeps at most ``max_open_bins`` partially filled bins.

    A bitset indexes the remaining capacities: bit ``n`` is set if some bin has exactly ``n`` units free.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._unopened = max_open_bins
        self._next_id = first_id
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if needed to stay within the limit.
        """
        if candidate_bits := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if not self._unopened and length < self._capacity:
                self._take(_lowest_set_bit(self._free_spaces))
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._unopened -= 1

    def _take(self, free_space: int) -> int:
        if len(self._bins[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        self._unopened += 1
        return self._bins[free_space].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
