"""Queries on landed rows and the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.ingest import landed, overlap, validation
from wattledger.operators.merge import change_type_for_run, union_as_text
from wattledger.operators.ranking import number_rows
from wattledger.operators.staging import stage
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions
from wattledger.schemas import DELIVERY_KEY, PULL_ORDER, RAW_COLUMNS, RAW_FIELDS
from wattledger.sources import warehouse as layouts
from wattledger.sources.dataset import read_landed, read_raw
from wattledger.sources.warehouse import Warehouse


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table. Raises an error if it does not exist or lacks required columns, listing all missing ones."""
    return read_raw(spark, data_dir)


def valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that fail validation, each with its missing fields."""
    _, rejected_rows = validation.split_valid(
        read_landed(spark, data_dir), *DELIVERY_KEY
    )
    return rejected_rows


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected landed rows per feed and combination of missing fields, with the first and last affected pull."""
    return (
        valid_split(spark, data_dir)
        .groupBy("feed_id", "missing_fields")
        .agg(
            F.count("*").alias("rejects"),
            F.min("pull_no").alias("first_pull"),
            F.max("pull_no").alias("last_pull"),
        )
    )


def raw_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid landed row for each raw key, with its pull and row sequence numbers."""
    latest_rows = landed.get_latest_valid_rows(
        read_landed(spark, data_dir).select(*RAW_COLUMNS, *PULL_ORDER)
    )
    return with_scaled_shuffle_partitions(latest_rows.select(*RAW_COLUMNS, *PULL_ORDER))


def raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table from all landed rows and return it with the extra ``remark`` field."""
    warehouse = Warehouse.scratch(spark)
    landed_rows = read_landed(spark, data_dir)
    snapshot = (
        warehouse.raw.read()
        if landed.rebuild_raw(warehouse, landed_rows)
        else landed_rows.limit(0)
    )
    return snapshot.select(*RAW_COLUMNS, "remark")


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rows into the raw table and return it with each key's change type."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.overwrite(read_raw(spark, data_dir))
    run_id = landed.merge_landed(warehouse, read_landed(spark, data_dir))
    return warehouse.raw.read().select(
        *RAW_COLUMNS, change_type_for_run(run_id).alias("origin")
    )


def relaxed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored rows with a batch that has numeric columns, casting all raw fields to strings."""
    stored_rows = read_raw(spark, data_dir).select(F.lit("stored").alias("origin"), "*")
    batch = read_raw(spark, data_dir, "typed_rows").select(
        F.lit("batch").alias("origin"), "*"
    )
    return union_as_text(stored_rows, batch, RAW_FIELDS)


def overlap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed rows at or after each feed's latest stored period."""
    rows = overlap.with_stored_cutoff(
        validation.valid_rows(read_landed(spark, data_dir)), read_raw(spark, data_dir)
    )
    return with_scaled_shuffle_partitions(
        rows.filter(overlap.is_at_or_after_cutoff())
        .select(*DELIVERY_KEY, *RAW_FIELDS, "cutoff")
        .distinct()
    )


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving rows that incremental loads skip. A high count means the feed needs a full load."""
    valid_rows = validation.valid_rows(read_landed(spark, data_dir))
    pull_watermarks = stage(
        with_scaled_shuffle_partitions(overlap.get_latest_period_per_pull(valid_rows)),
        "pulls",
    )
    all_watermarks = overlap.get_latest_stored_period(read_raw(spark, data_dir)).union(
        pull_watermarks
    )
    late_rows = overlap.with_pull_cutoff(
        valid_rows, all_watermarks, pull_watermarks
    ).filter(~overlap.is_at_or_after_cutoff())
    return with_scaled_shuffle_partitions(
        late_rows.select(
            *DELIVERY_KEY, "period", "facility", "generator", "cutoff"
        ).distinct()
    )


def storage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table by feed in descending period order and return it with per-feed row numbers."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.overwrite(read_raw(spark, data_dir))
    numbered_rows = number_rows(
        warehouse.raw.read().select(*RAW_COLUMNS), layouts.storage_order(), ["feed_id"]
    )
    return numbered_rows.select("feed_id", "row_no", *RAW_FIELDS)
