"""Materialization of intermediate results so that they survive executor loss."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.files import scratch_path, scratch_scope
from wattledger.operators.sizes import observe_size, cache_size


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and return a scan of the result.

    Unlike a cache, the result survives executor loss and later writes to its source tables. Readers also get
    column pruning. Size metrics are collected during the write, so ``get_table_size`` on the result needs no job.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, label))


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute``, then delete any intermediate data that it staged."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return write_and_read(compute(), path)


def write_and_read(
    rows: DataFrame, path: str, mode: str = "errorifexists", **options: str
) -> DataFrame:
    size = observe_size(
        rows, lambda observed_df: observed_df.write.mode(mode).parquet(path, **options)
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return cache_size(written_df, size) if size else written_df


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as empty and prunes from unions and joins."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
