"""Helpers for reading a landing directory as a stream and running streaming jobs on it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattledger import files
from wattledger.operators.staging import run_concurrently
from wattledger.operators.task_sizes import read_in_small_splits
from wattledger.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema, oldest file first."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so build a glob that matches just this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    # By default Spark skips files more than a week older than the newest it has seen, such as restored files.
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = files_per_batch
    return read_in_small_splits(
        spark,
        lambda session: session.readStream.schema(schema)
        .options(**options)
        .parquet(path),
    )


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a stream writer that calls ``process_batch(batch_df, run_id)`` and checkpoints in the warehouse.

    A batch replayed after a failure has the same rows and the same run ID. Data staged by ``process_batch`` is
    deleted when it returns.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stopping a query interrupts its thread. Use a separate thread so partition overwrites are not interrupted.
        with files.scratch_scope(warehouse.spark):
            run_concurrently(
                warehouse.spark,
                lambda: process_batch(batch_df, f"{name}-{batch_id:012d}"),
            )

    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(name)
    ).foreachBatch(run_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process every file that the job has not seen yet, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
