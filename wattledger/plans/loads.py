"""Load and refresh queries that replay the dataset's recorded HTTP attempts in place of live sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.ingest import loads, progress
from wattledger.ingest.landed import merge_landed
from wattledger.ingest.pulls import RecordedPull
from wattledger.ingest.scan import COMPLETE, INTERRUPTED
from wattledger.refresh import LOAD_COUNTERS, ROW_COUNT_COLUMNS, refresh_feeds
from wattledger.schemas import RAW_COLUMNS, RAW_KEY
from wattledger.sources.dataset import read_landed, read_raw, read_readings, read_table
from wattledger.sources.warehouse import Warehouse


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each feed's planned load of pull 1, rebuild its model, and return a report on both steps."""
    report = refresh_feeds(
        _create_seeded_warehouse(spark, data_dir),
        _read_feeds(spark, data_dir),
        _read_pull(spark, data_dir),
    )
    return report.select(
        "feed_id",
        "run_status",
        "load_mode",
        "total_rows_valid",
        "total_rows_invalid",
        *ROW_COUNT_COLUMNS
    )


def first_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty warehouse from pull 1 and return daily facility totals from the written model."""
    warehouse = Warehouse.scratch(spark)
    refresh_feeds(
        warehouse,
        _with_auto_mode(_read_feeds(spark, data_dir)),
        _read_pull(spark, data_dir),
    )
    return warehouse.model().facility_view()


def second_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator view after two daily refreshes: pull 1, then pull 2 in auto mode.

    Each feed retains the model from its last successful refresh.
    """
    warehouse = _create_seeded_warehouse(spark, data_dir)
    feeds = _read_feeds(spark, data_dir)
    refresh_feeds(warehouse, feeds, _read_pull(spark, data_dir, 1))
    refresh_feeds(warehouse, _with_auto_mode(feeds), _read_pull(spark, data_dir, 2))
    return warehouse.model().generator_view()


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each feed's rows with a full load of pull 1 and return the raw table."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    loads.run_loads(
        warehouse,
        loads.plan_full_loads(_read_feeds(spark, data_dir)),
        _read_pull(spark, data_dir),
    )
    return warehouse.raw.read().select(*RAW_COLUMNS)


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted full loads from their saved offsets and return the raw table."""
    return _run_loads_for_action(spark, data_dir, progress.RESUME)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update fully loaded feeds incrementally from their high watermarks and return the raw table."""
    return _run_loads_for_action(spark, data_dir, progress.INCREMENTAL)


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of pull 1, finish incomplete loads from pull 2, and return the raw table.

    The warehouse directory is the only state shared between the two runs.
    """
    feeds = _with_auto_mode(_read_feeds(spark, data_dir))
    root = Warehouse.scratch(spark).root
    for pull_no in (1, 2):
        warehouse = Warehouse(spark, root)
        pending_loads = loads.plan_next_loads(warehouse, feeds).filter(
            F.col("load_action") != progress.INCREMENTAL
        )
        loads.run_loads(warehouse, pending_loads, _read_pull(spark, data_dir, pull_no))
    return warehouse.raw.read().select(*RAW_COLUMNS, "pull_no")


def extra_fields_load(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ("unit", "remark")
) -> DataFrame:
    """Load pull 1 for each feed, merge the landed rows, and return the raw table with the extra ``fields``."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    plan = loads.plan_next_loads(warehouse, _read_feeds(spark, data_dir))
    loads.run_loads(warehouse, plan, _read_pull(spark, data_dir), extra_fields=fields)
    merge_landed(warehouse, read_landed(spark, data_dir), fields)
    return warehouse.raw.read().select(*RAW_COLUMNS, *fields)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pull 1 and return each feed's logged retries, skipped rows and failures, with API keys redacted."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    loads.run_loads(
        warehouse,
        loads.plan_next_loads(warehouse, _read_feeds(spark, data_dir)),
        _read_pull(spark, data_dir),
    )
    return warehouse.log(loads.EVENT_LOG).read().drop("pull_no", "run_id")


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's next load action (full, resume or incremental), start offset and cutoff."""
    return _build_load_plan(spark, data_dir).select(
        "feed_id", "load_action", "start_offset", "cutoff"
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and row and page counts of each feed's planned load of pull 1, without storing anything."""
    summary = loads.extract(
        _build_load_plan(spark, data_dir), _read_pull(spark, data_dir)
    ).summary
    return summary.select("feed_id", "load_mode", "outcome", *LOAD_COUNTERS)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planned loads of pull 1 and return the rows they write to the progress table."""
    warehouse = _create_seeded_warehouse(spark, data_dir)
    plan = loads.plan_next_loads(warehouse, _read_feeds(spark, data_dir))
    summary = loads.run_loads(warehouse, plan, _read_pull(spark, data_dir))
    checkpointed_loads = summary.filter(F.col("outcome").isin(COMPLETE, INTERRUPTED))
    return (
        warehouse.progress.read()
        .join(checkpointed_loads, "feed_id", "left_semi")
        .drop("last_run_at")
    )


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's latest stored period with the high watermark in its saved progress."""
    return progress.check_watermarks(
        progress.parse_progress(_read_feeds(spark, data_dir)), read_raw(spark, data_dir)
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw keys that a full load of pull 1 would add, remove or change."""
    changes = loads.compare_with_source(
        _read_feeds(spark, data_dir),
        read_raw(spark, data_dir),
        _read_pull(spark, data_dir),
    )
    return changes.select(
        *RAW_KEY,
        "change_type",
        F.col("old.outage").alias("stored_outage"),
        F.col("new.outage").alias("source_outage")
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feeds")


def _with_auto_mode(feeds: DataFrame) -> DataFrame:
    return feeds.withColumn("requested_mode", F.lit("auto"))


def _read_pull(spark: SparkSession, data_dir: str, pull_no: int = 1) -> RecordedPull:
    return RecordedPull(read_readings(spark, data_dir, "feed_pages"), pull_no)


def _build_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _read_feeds(spark, data_dir)
    return progress.plan_loads(
        feeds, progress.parse_progress(feeds), read_raw(spark, data_dir)
    )


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loads.import_raw_table(
        warehouse, read_raw(spark, data_dir), _read_feeds(spark, data_dir)
    )
    return warehouse


def _run_loads_for_action(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    warehouse = _create_seeded_warehouse(spark, data_dir)
    plan = loads.plan_next_loads(
        warehouse, _with_auto_mode(_read_feeds(spark, data_dir))
    )
    loads.run_loads(
        warehouse,
        plan.filter(F.col("load_action") == action),
        _read_pull(spark, data_dir),
    )
    return warehouse.raw.read().select(*RAW_COLUMNS)
