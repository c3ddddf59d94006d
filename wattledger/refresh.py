"""Batch entry point: load each feed, rebuild its model and report on both steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.ingest.loads import plan_next_loads, run_loads
from wattledger.ingest.pulls import Pull
from wattledger.ingest.scan import COMPLETE
from wattledger.model.build import update_model, with_reading_counts
from wattledger.model.gates import PASSED
from wattledger.model.summaries import extract_periods, raw_summary, reading_summary
from wattledger.operators.sizes import select_with_size_bound
from wattledger.sources.warehouse import Warehouse, new_run_id

REFRESH_LOG = "refreshes"
SUCCESS = "success"

LOAD_COUNTERS = (
    "total_rows_reported",
    "total_rows_valid",
    "total_rows_invalid",
    "pages_processed",
    "pages_failed",
)
PROGRESS_COLUMNS = ("full_extract_completed", "next_offset", "last_successful_period")
ROW_COUNT_COLUMNS = ("raw_rows", "facilities_rows", "generators_rows", "outages_rows")
REPORT_COLUMNS = (
    "feed_id",
    "run_status",
    "error",
    "load_mode",
    *LOAD_COUNTERS,
    *PROGRESS_COLUMNS,
    *ROW_COUNT_COLUMNS,
)


def refresh_feeds(
    warehouse: Warehouse,
    feeds_df: DataFrame,
    pull: Pull,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Refresh feeds from ``pull``, then log and return one row per feed with its ``run_status`` and any ``error``.

    ``feeds_df`` must have ``feed_id``, ``endpoint``, ``page_size`` and ``requested_mode`` columns. The mode is
    ``full`` for a full reload, or ``auto`` or null to resume from saved progress. A model is only built from a
    complete load, and a feed that fails at either step keeps its previous model. Source fields listed in
    ``extra_fields`` are also stored in the raw table.
    """
    run_id = new_run_id()
    loads_df = run_loads(
        warehouse, plan_next_loads(warehouse, feeds_df), pull, run_id, extra_fields
    )
    verdicts_df = update_model(
        warehouse,
        select_with_size_bound(loads_df, "feed_id", where=F.col("outcome") == COMPLETE),
        run_id,
    )
    builds_df = with_reading_counts(
        verdicts_df.drop("raw_rows"), reading_summary(warehouse)
    )

    raw_counts_df = (
        extract_periods(raw_summary(warehouse))
        .groupBy("feed_id")
        .agg(F.sum("raw_rows").alias("raw_rows"))
    )
    runs_df = feeds_df.select("feed_id", "requested_mode")
    for details_df in (loads_df, warehouse.progress.read(), raw_counts_df, builds_df):
        runs_df = runs_df.join(details_df, "feed_id", "left")
    report_df = (
        _with_run_status(runs_df).fillna({"raw_rows": 0}).select(*REPORT_COLUMNS)
    )
    return warehouse.log(REFRESH_LOG).write(run_id, report_df)


def _with_run_status(runs_df: DataFrame) -> DataFrame:
    rejected = F.col("outcome").isNull()
    load_failed = F.col("outcome") != COMPLETE
    model_failed = ~F.col("verdict").eqNullSafe(PASSED)
    status = (
        F.when(rejected, "rejected")
        .when(load_failed, "load_failed")
        .when(model_failed, "model_failed")
    )
    error = (
        F.when(rejected, F.format_string("there is no mode '%s'", "requested_mode"))
        .when(load_failed, F.col("error"))
        .when(model_failed, F.coalesce("verdict", F.lit("there are no raw rows")))
    )
    return runs_df.withColumns(
        {"run_status": status.otherwise(SUCCESS), "error": error}
    )
