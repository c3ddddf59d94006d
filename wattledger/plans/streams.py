"""Streaming jobs that use a dataset table as their landing directory and run until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.schemas import (
    ATTEMPT_SCHEMA,
    LANDED_ROW_SCHEMA,
    LOG_LINE_SCHEMA,
    RAW_COLUMNS,
)
from wattledger.sources.dataset import read_raw, table_path
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import boards, monitors, raw
from wattledger.streaming.landing import run_available_now, read_landing_stream


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all new and revised rows from the landing stream and return the raw table."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    run_available_now(
        raw.upsert_landed_rows(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.raw.read().select(*RAW_COLUMNS, "pull_no")


def stream_overlap_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed pulls, skipping periods before an advancing cutoff, and return the raw table."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    run_available_now(
        raw.upsert_incremental_pulls(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.raw.read().select(*RAW_COLUMNS, "pull_no")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of recorded responses into an empty warehouse and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        raw.ingest_pages(
            warehouse,
            read_landing_stream(
                spark, table_path(data_dir, "feed_pages"), ATTEMPT_SCHEMA
            ),
        )
    )
    return warehouse.raw.read().select(*RAW_COLUMNS, "pull_no")


def stream_facility_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily facility totals, updated as new and revised generator readings arrive."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        boards.track_facility_totals(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.table(boards.FACILITY_TOTALS).read()


def stream_unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status table that tracks each generator's latest reading."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        boards.track_unit_status(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.table(boards.UNIT_STATUS).read()


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per generator and day of full outage, flagging alerts withdrawn by a later pull."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        boards.track_outage_alerts(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.table(boards.ALERTS).read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of landed rows, duplicate deliveries, invalid rows and rows that fail to cast."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        monitors.track_hourly_quality(warehouse, _read_landed_stream(spark, data_dir))
    )
    return warehouse.table(monitors.HOURLY_QUALITY).read()


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's logged warnings and errors into incidents."""
    warehouse = Warehouse.scratch(spark)
    log_lines = read_landing_stream(
        spark, table_path(data_dir, "app_logs"), LOG_LINE_SCHEMA
    )
    run_available_now(monitors.track_error_bursts(warehouse, log_lines))
    return warehouse.table(monitors.ERROR_BURSTS).read().drop("last_run_id")


def _read_landed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(
        spark, table_path(data_dir, "landed_rows"), LANDED_ROW_SCHEMA
    )


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.overwrite(read_raw(spark, data_dir))
    return warehouse
