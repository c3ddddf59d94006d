"""Run full, resumed and incremental loads for any number of feeds in a single job.

The load types differ only in their start offset, whether they have a cutoff, and whether they overwrite or upsert
the feed's rows. Failures are isolated per feed and reported as rows in the summary.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.files import scratch_scope
from wattledger.functions.columns import quoted
from wattledger.ingest import events, scan
from wattledger.ingest.progress import (
    FULL,
    INCREMENTAL,
    REJECT,
    parse_progress,
    plan_loads,
    compute_watermarks,
)
from wattledger.ingest.pulls import Pull
from wattledger.model.summaries import read_stored_periods
from wattledger.operators.joins import lookup_join
from wattledger.operators.merge import diff_tables, get_latest_rows
from wattledger.operators.sizes import select_with_size_bound
from wattledger.operators.staging import run_concurrently, stage
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions
from wattledger.reporting import log_problem_counts
from wattledger.schemas import (
    ARRIVAL_ORDER,
    PULL_KEY,
    RAW_COLUMNS,
    RAW_KEY,
    REQUEST_KEY,
    validate_extra_fields,
)
from wattledger.sources import responses
from wattledger.sources.warehouse import Warehouse, new_run_id, filter_by_feeds

LOAD_LOG = "loads"
EVENT_LOG = "load_events"


@dataclass(frozen=True)
class ExtractResult:
    """Data extracted by a set of loads: one ``summary`` row per feed, the ``entries`` from page responses, the request
    ``attempts``, and ``answers``, which holds each request's final attempt number in its ``answer`` column.
    """

    summary: DataFrame
    entries: DataFrame
    attempts: DataFrame
    answers: DataFrame
    extra_fields: Sequence[str] = ()

    def rows(self) -> DataFrame:
        """Return the valid rows to write, with their arrival order. Excludes loads aborted by denied access."""
        scanned_entries = self._up_to_the_end(
            self.entries, of_loads=F.col("outcome") != scan.ABORTED
        )
        columns = (*RAW_COLUMNS, *ARRIVAL_ORDER, *map(quoted, self.extra_fields))
        return scanned_entries.filter(F.col("is_valid") & F.col("is_recent")).select(
            *columns
        )

    def events(self) -> DataFrame:
        """Return the retry, skipped-row and failure events for requests up to each load's end offset."""
        retries = events.build_retry_events(
            self.attempts, self._up_to_the_end(self.answers)
        )
        skipped = events.skipped_rows(self._up_to_the_end(self.entries))
        return retries.union(skipped).union(events.build_failure_events(self.summary))

    def replaced_feeds(self) -> DataFrame:
        """Return the feeds to overwrite. Includes interrupted full loads, which a resumed load later completes."""
        has_rows = (F.col("outcome") != scan.ABORTED) & (F.col("total_rows_valid") > 0)
        return select_with_size_bound(
            self.summary, "feed_id", where=(F.col("load_action") == FULL) & has_rows
        )

    def _up_to_the_end(
        self, df: DataFrame, of_loads: Column | None = None
    ) -> DataFrame:
        offsets = select_with_size_bound(
            self.summary, "feed_id", "end_offset", where=of_loads
        )
        return lookup_join(df, offsets, ["feed_id"], ["page_offset"]).filter(
            F.col("page_offset") <= F.col("end_offset")
        )


def extract(
    plan: DataFrame, pull: Pull, extra_fields: Sequence[str] = ()
) -> ExtractResult:
    """Fetch the row counts and then the pages for ``plan`` (see ``plan_loads``), without writing to the warehouse."""
    loads = plan.filter(F.col("load_action") != REJECT).withColumn(
        "pull_no", F.lit(pull.pull_no)
    )
    count_attempts = pull.count_attempts(loads)
    counts = responses.get_count_responses(count_attempts).select(
        *PULL_KEY,
        "total",
        F.col("attempt").alias("answer"),
        responses.failure().alias("count_failure")
    )
    scans = stage(loads.join(counts, list(PULL_KEY), "left"), "scans")
    truncated_scans, page_attempts = pull.page_attempts(scans)
    entries = stage(
        with_scaled_shuffle_partitions(
            scan.get_scanned_entries(truncated_scans, page_attempts, extra_fields)
        ),
        "entries",
    )
    pages = stage(scan.summarize_pages(entries).drop("newest_period"), "pages")

    final_attempts = pages.select(*REQUEST_KEY, F.col("attempt").alias("answer"))
    final_attempts = final_attempts.union(
        scans.select(*PULL_KEY, F.lit("count"), F.lit(0), "answer")
    )
    attempts = count_attempts.union(page_attempts)
    return ExtractResult(
        scan.summarize_scans(scans, pages),
        entries,
        attempts,
        final_attempts,
        extra_fields,
    )


def import_raw_table(warehouse: Warehouse, raw: DataFrame, feeds: DataFrame) -> None:
    """Import an external raw table, along with the progress in each feed's ``state_json``."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw.overwrite(raw),
        lambda: warehouse.progress.overwrite(parse_progress(feeds)),
    )


def plan_full_loads(feeds: DataFrame) -> DataFrame:
    """Plan a full load for every feed, regardless of its requested mode or stored data."""
    return feeds.select(
        "feed_id",
        "endpoint",
        "page_size",
        F.lit(FULL).alias("load_action"),
        F.lit(0).cast("long").alias("start_offset"),
        F.lit(None).cast("string").alias("cutoff"),
    )


def plan_next_loads(warehouse: Warehouse, feeds: DataFrame) -> DataFrame:
    """Plan each feed's next load from its requested mode and the state saved in the warehouse."""
    warehouse.progress.recover()
    return plan_loads(feeds, warehouse.progress.read(), read_stored_periods(warehouse))


def run_loads(
    warehouse: Warehouse,
    plan: DataFrame,
    pull: Pull,
    run_id: str | None = None,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Run the planned loads into the warehouse and return their summary. Failed loads have ``error`` set.

    Any ``extra_fields`` are stored as strings alongside the seven standard fields. The summary and events are
    logged. Progress is saved only after the raw write succeeds, so a run that crashes between the two is
    repeated. The write is idempotent, so rows that were already stored are unchanged.
    """
    run_id = run_id or new_run_id()
    warehouse.raw.widen(validate_extra_fields(extra_fields))
    with scratch_scope(warehouse.spark):
        result = extract(plan, pull, extra_fields)
        result = replace(
            result, summary=warehouse.log(LOAD_LOG).write(run_id, result.summary)
        )
        run_concurrently(
            warehouse.spark,
            lambda: _persist_extract(warehouse, result),
            lambda: log_problem_counts(
                warehouse.log(EVENT_LOG).write(run_id, result.events()),
                "event_type",
                "Load events",
            ),
        )
    return result.summary


def _persist_extract(warehouse: Warehouse, result: ExtractResult) -> None:
    new_rows = result.rows()
    replaced_feeds = result.replaced_feeds()
    replaced_periods = filter_by_feeds(read_stored_periods(warehouse), replaced_feeds)
    affected_periods = new_rows.select("feed_id", "period").union(
        replaced_periods.select("feed_id", "period")
    )
    partitions = warehouse.raw.partitions_of(affected_periods)
    warehouse.raw.replace_groups(replaced_feeds, new_rows, ARRIVAL_ORDER, partitions)
    warehouse.progress.upsert(
        compute_progress(result.summary, read_stored_periods(warehouse))
    )


def compute_progress(summary: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the progress to save once ``raw`` includes the loaded periods. Skips ``ABORTED`` and ``NO_ROWS`` loads.

    Pages are ordered newest first, so an interrupted incremental load stores recent days but leaves a gap before
    them. ``unread_since`` records its cutoff so the next load can backfill from there.
    """
    is_incremental = F.col("load_action") == INCREMENTAL
    is_interrupted = F.col("outcome") == scan.INTERRUPTED
    has_no_new_rows = (
        is_incremental & ~is_interrupted & (F.col("total_rows_valid") == 0)
    )
    loads_to_save = summary.filter(
        F.col("outcome").isin(scan.COMPLETE, scan.INTERRUPTED)
    )
    return loads_to_save.join(compute_watermarks(raw), "feed_id", "left").select(
        "feed_id",
        (is_incremental | ~is_interrupted).alias("full_extract_completed"),
        F.when(is_interrupted & ~is_incremental, F.col("end_offset")).alias(
            "next_offset"
        ),
        F.when(has_no_new_rows, F.col("cutoff"))
        .otherwise(F.col("stored_period"))
        .alias("last_successful_period"),
        F.when(is_interrupted & is_incremental, F.col("cutoff")).alias("unread_since"),
        F.current_timestamp().alias("last_run_at"),
    )


def compare_with_source(feeds: DataFrame, raw: DataFrame, pull: Pull) -> DataFrame:
    """Return the rows a full load would insert, delete or update, for feeds whose source can be read completely.

    The result contains the raw key, ``change_type``, and the non-key fields of each side as ``old`` and ``new``.
    """
    result = extract(plan_full_loads(feeds), pull)
    is_readable = (F.col("outcome") == scan.COMPLETE) & (F.col("total_rows_valid") > 0)
    result = replace(
        result, summary=stage(result.summary.filter(is_readable), "readable-feeds")
    )
    stored_rows = filter_by_feeds(raw, result.summary)
    value_columns = [name for name in RAW_COLUMNS if name not in RAW_KEY]
    return diff_tables(
        stored_rows,
        get_latest_rows(result.rows(), RAW_KEY, ARRIVAL_ORDER),
        RAW_KEY,
        value_columns,
    )
