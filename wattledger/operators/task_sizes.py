"""Input split and shuffle partition tuning that keeps task sizes bounded as tables grow.

A reading takes a few bytes on disk but about 200 bytes in a sort. Spark sizes tasks by compressed bytes, so with its
defaults a single task can hold gigabytes. These sizes are session-level settings, so they are lowered in a clone of
the caller's session to avoid affecting the caller's other queries.
"""

import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.sizes import get_conf_bytes, estimate_input_bytes

# Input file bytes per task. Shuffle data is less compressed, so shuffle partitions target twice this size.
TASK_BYTES = 8 * 1024 * 1024
FILES_PER_TASK = 32


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], density: int = 1
) -> DataFrame:
    """Return the file scan or stream built by ``read``, with splits capped at ``TASK_BYTES`` wherever it is used.

    ``density`` is the files' rows per byte relative to files of readings. The split size is divided by it.
    """
    return _rebind_to_session(
        spark, read(_derive_session(spark, TASK_BYTES // density, 1))
    )


def with_scaled_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Scale the DataFrame's shuffle partition count with its input size, so that partition sizes stay bounded."""
    if not is_large_input(df):
        return df
    num_partitions = 2 * estimate_input_bytes(df) // TASK_BYTES
    # Use the next power of two so that inputs of a similar size share a cached session.
    return _rebind_to_session(
        _derive_session(df.sparkSession, TASK_BYTES, 2 ** num_partitions.bit_length()),
        df,
    )


def is_large_input(df: DataFrame) -> bool:
    """Return whether the estimated input size exceeds what a single task should read."""
    return estimate_input_bytes(df) > TASK_BYTES


def _derive_session(
    spark: SparkSession, task_bytes: int, least_partitions: int
) -> SparkSession:
    return _get_cached_session(
        spark, frozenset(spark.conf.getAll.items()), task_bytes, least_partitions
    )


@lru_cache(maxsize=32)
def _get_cached_session(
    spark: SparkSession, settings: frozenset, task_bytes: int, least_partitions: int
) -> SparkSession:
    """Return a tuned clone of the session, reused until the original session's ``settings`` change."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 * task_bytes,
    }
    for conf_key, max_bytes in byte_limits.items():
        session.conf.set(conf_key, min(max_bytes, get_conf_bytes(session, conf_key)))
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for conf_key in {
        "spark.sql.shuffle.partitions",
        *({initial_partitions_key} & dict(settings).keys()),
    }:
        session.conf.set(
            conf_key, max(least_partitions, int(session.conf.get(conf_key)))
        )
    # By default, partition discovery launches one listing task per daily partition.
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    return session


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session. Its scans keep the split settings of the session that created them."""
    view_name = f"wattledger_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)
