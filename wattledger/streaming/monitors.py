"""Live ingestion monitoring tables: hourly data quality metrics and error bursts in the logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.dates import year_month, time_bucket, utc_day, utc_hour
from wattledger.ingest.validation import is_valid
from wattledger.model.normalize import is_usable, normalize
from wattledger.operators.joins import lookup_join
from wattledger.operators.sizes import get_table_size
from wattledger.operators.staging import stage
from wattledger.schemas import DELIVERY_KEY
from wattledger.sources.partitioning import MONTH
from wattledger.sources.store import TableSpec
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.landing import for_each_batch

BURST_GAP_SECONDS = 600
BURST_SEVERITIES = ("WARNING", "ERROR", "CRITICAL")

HOURLY_QUALITY = TableSpec(
    "hourly_quality",
    "window_start TIMESTAMP, rows_landed BIGINT, extra_deliveries BIGINT, rows_invalid BIGINT, "
    "rows_untypable BIGINT",
    ("window_start",),
    day=lambda: utc_day("window_start"),
)
# Partitioned like the hourly table, so that a batch affects the same partitions in both.
DELIVERIES = TableSpec(
    "deliveries",
    "window_start TIMESTAMP, feed_id BIGINT, pull_no INT, row_seq BIGINT, valid BOOLEAN, usable BOOLEAN",
    HOURLY_QUALITY.key,
    day=HOURLY_QUALITY.day,
    # A delivery takes under two bytes on disk but needs a hash table entry when duplicates are counted.
    density=8,
)
ERROR_BURSTS = TableSpec(
    "error_bursts",
    "feed_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, line_count BIGINT, error_count BIGINT, "
    "last_run_id STRING",
    ("feed_id", "last_at"),
    day=lambda: utc_day("last_at"),
)


def track_hourly_quality(warehouse: Warehouse, landed: DataFrame) -> DataStreamWriter:
    """Maintain ``HOURLY_QUALITY``: exact counts of rows, duplicates and bad rows per UTC hour of arrival.

    Duplicates may arrive in different batches, so each delivery's key and validation results are written to an
    append-only table, from which the hours affected by a batch are recomputed.
    """
    deliveries_table = warehouse.journal(DELIVERIES)
    quality_table = warehouse.table(HOURLY_QUALITY)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        hours_df = stage(batch_df.select("window_start").distinct(), "hours")
        deliveries_table.append(
            run_id,
            normalize(batch_df).withColumns(
                {"valid": is_valid(), "usable": is_usable()}
            ),
        )
        partitions = deliveries_table.partitions_of(hours_df)
        df = lookup_join(
            deliveries_table.read(partitions),
            hours_df,
            ["window_start"],
            DELIVERY_KEY,
            "left_semi",
        )
        quality_table.upsert(_hourly_counts(df), partitions=partitions)

    return for_each_batch(
        warehouse,
        "hourly-quality",
        landed.withColumn("window_start", utc_hour("landed_at")),
        process_batch,
    )


def _hourly_counts(deliveries_df: DataFrame) -> DataFrame:
    deduplicated_df = deliveries_df.groupBy(*deliveries_df.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated_df.groupBy("window_start").agg(
        F.count("*").alias("rows_landed"),
        F.sum(F.col("copies") - 1).alias("extra_deliveries"),
        F.count_if(~F.col("valid")).alias("rows_invalid"),
        F.count_if(F.col("valid") & ~F.col("usable")).alias("rows_untypable"),
    )


def track_error_bursts(warehouse: Warehouse, log_lines: DataFrame) -> DataStreamWriter:
    """Maintain ``ERROR_BURSTS``: each feed's warnings and errors, sessionized with a maximum gap of ten minutes.

    Log lines are pre-aggregated into ten-minute buckets, so even a feed that floods the log produces few rows.
    These intervals are then merged with nearby existing bursts, so a late line can bridge two bursts. Only the
    partitions containing their end dates are rewritten. Each burst records the last batch that updated it, so a
    replay skips the feeds that were already processed.
    """
    bursts_table = warehouse.table(ERROR_BURSTS)

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        lines_df = batch_df.withColumn("last_run_id", F.lit(run_id))
        intervals_df = stage(
            _aggregate_bursts(lines_df, time_bucket("first_at", BURST_GAP_SECONDS)),
            "pieces",
        )
        if not get_table_size(intervals_df).rows:
            return
        bursts_table.recover()
        in_range, first_month = _get_burst_merge_bounds(intervals_df)
        candidates_df = bursts_table.scan().filter(
            in_range & (F.col(MONTH) >= first_month)
        )
        partitions = bursts_table.partitions_of(
            candidates_df.select(*intervals_df.columns).union(intervals_df)
        )
        existing_df = bursts_table.read(partitions)
        processed_df = (
            existing_df.filter(F.col("last_run_id") == run_id)
            .select("feed_id")
            .distinct()
        )
        merged_df = _merge_bursts(
            existing_df.filter(in_range).unionByName(
                intervals_df.join(processed_df, "feed_id", "left_anti")
            )
        )
        bursts_table.overwrite_partitions(
            existing_df.filter(~in_range).unionByName(merged_df), partitions
        )

    lines_df = log_lines.filter(
        F.col("feed_id").isNotNull() & F.col("severity").isin(*BURST_SEVERITIES)
    ).select(
        "feed_id",
        F.col("logged_at").alias("first_at"),
        F.col("logged_at").alias("last_at"),
        F.lit(1).alias("line_count"),
        (F.col("severity") != "WARNING").cast("int").alias("error_count"),
    )
    return for_each_batch(warehouse, "error-bursts", lines_df, process_batch)


def _get_burst_merge_bounds(intervals_df: DataFrame) -> tuple[Column, Column]:
    """Return a predicate for bursts within one gap of the intervals' time range, and their earliest end month."""
    min_us, max_us = intervals_df.agg(
        F.min(F.unix_micros("first_at")), F.max(F.unix_micros("last_at"))
    ).first()
    gap_us = BURST_GAP_SECONDS * 1_000_000
    start = F.timestamp_micros(F.lit(min_us - gap_us))
    end = F.timestamp_micros(F.lit(max_us + gap_us))
    return (F.col("last_at") >= start) & (F.col("first_at") <= end), year_month(
        utc_day(start)
    )


def _merge_bursts(intervals_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("feed_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        F.unix_micros("first_at") - F.unix_micros(prev_max_end)
        > BURST_GAP_SECONDS * 1_000_000
    )
    df = intervals_df.withColumn("after_gap", is_new_burst).withColumn(
        "burst", F.count_if("after_gap").over(window)
    )
    return _aggregate_bursts(df, F.col("burst"))


def _aggregate_bursts(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals_df.groupBy("feed_id", group_key.alias("part"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("error_count").alias("error_count"),
            F.max("last_run_id").alias("last_run_id"),
        )
        .drop("part")
    )
