"""Build a Spark session tuned for these jobs. The jobs also work with any other session."""

import sys
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single refresh generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites adds several JVM calls to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state grows with the number of generators, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
    # Batch jobs favor throughput over short GC pauses. Hadoop forks a process to set each local file's permissions.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux"),
    # Listing local directories sequentially is faster than running a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Readings compress to a few bytes each, so even 1 MB of file or shuffle data is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``local_cores`` local threads if given and the spark-submit master otherwise."""
    builder = SparkSession.builder.appName("wattledger").config(map=SETTINGS)
    if local_cores is None:
        builder = builder.config(map=CLUSTER_SETTINGS)
    else:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", str(local_cores))
    return builder.config(map=dict(settings or {})).getOrCreate()
