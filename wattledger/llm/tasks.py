"""Utilities for running NumPy code on Arrow batches inside Spark tasks with bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.arrays import run_offsets
from wattledger.operators.sizes import get_conf_bytes
from wattledger.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | Sequence]

# Text is processed in slices of about this size, which limits intermediate arrays to tens of megabytes.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 2 * SLICE_BYTES
VECTOR_BLOCK_SIZE = 16_384


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches the session sends to Python to about ``BATCH_BYTES``. Rows are never split.

    Spark's default is 64 MB, and a task holds several copies of its batch off-heap, where they cannot spill to disk.
    The previous value is not restored because query plans read the setting at execution time.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, min(BATCH_BYTES, get_conf_bytes(spark, conf_key)))


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_library(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ],
                arrow_schema,
            )
        # The worker process is reused, and later tasks may need this memory for NumPy.
        pa.default_memory_pool().release_unused()
        _freeze_gc()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``transform`` with batches of complete groups and the offsets of the group boundaries.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. ``key`` must be a non-null integer
    column, and the caller must bound the group size. The partition count is fixed because even a small input can be
    expensive to process. Row order is deterministic, so a retried task produces identical output.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key):
            yield from transform(batch, run_offsets(batch[key].to_numpy()))

    sorted_df = df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(
        key, *df.drop(key).columns
    )
    return map_batches(sorted_df, process_groups, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rebatch_by_bytes(batches: Batches, column: str) -> Batches:
    """Slice batches so that each holds about ``SLICE_BYTES`` of ``column``. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_rows(batches: Batches, batch_size: int) -> Batches:
    """Yield batches of exactly ``batch_size`` rows regardless of input boundaries. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            batch = batch.slice(batch_size - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def sum_over_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_partition`` returns for each partition.

    Vectors are split into blocks and summed on the executors, so the driver collects only one vector regardless of
    the partition count.
    """

    def to_blocks(vector: np.ndarray) -> Iterator[Columns]:
        for start in range(0, size, VECTOR_BLOCK_SIZE):
            if (block := vector[start : start + VECTOR_BLOCK_SIZE]).any():
                yield [start], [block.astype(np.float64).tobytes()]

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        vector = np.zeros(size)
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                vector[start : start + VECTOR_BLOCK_SIZE] += np.frombuffer(
                    block.as_buffer()
                )
        return vector

    schema = "start long, block binary"
    blocks_df = map_batches(
        df, lambda batches: to_blocks(aggregate_partition(batches)), schema
    )
    num_partitions = min(
        -(-size // VECTOR_BLOCK_SIZE), df.sparkSession.sparkContext.defaultParallelism
    )
    shuffled_df = blocks_df.repartitionById(
        num_partitions, (F.col("start") / VECTOR_BLOCK_SIZE).cast("int")
    )
    return sum_blocks(
        map_batches(shuffled_df, lambda batches: to_blocks(sum_blocks(batches)), schema)
        .toArrow()
        .to_batches()
    )


@cache
def _freeze_gc() -> None:
    """Exclude loaded libraries from the full garbage collection that a worker runs after every task."""
    gc.collect()
    gc.freeze()


def _to_arrow_array(
    values: np.ndarray | pa.Array | Sequence, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := run_offsets(pending[key].to_numpy())[-2]:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending
