"""Streaming ingestion into the raw table. Rows are stored with their arrival order, so the table serves as state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.ingest import overlap
from wattledger.ingest.validation import split_valid
from wattledger.operators.census import histogram_columns
from wattledger.operators.staging import run_concurrently, stage
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions
from wattledger.schemas import (
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    PAGE_KEY,
    PULL_KEY,
    PULL_ORDER,
)
from wattledger.sources import responses
from wattledger.sources.store import TableSpec
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.landing import for_each_batch

LANDED_REJECT_LOG = "rejected_landed_rows"
PAGE_REJECT_LOG = "rejected_page_rows"
BAD_PAGE_LOG = "rejected_pages"

PULL_PERIODS = TableSpec(
    "pull_periods", "feed_id BIGINT, pull_no INT, newest_period STRING", PULL_KEY
)


def upsert_landed_rows(warehouse: Warehouse, landed: DataFrame) -> DataStreamWriter:
    """Upsert the latest valid row per raw key by pull order, even when pulls arrive out of order.

    A landed row always takes precedence over one loaded from a page, since loads may number their pulls differently.
    """

    def write_valid_rows(valid_df: DataFrame, counts_df: DataFrame) -> None:
        warehouse.raw.keep_newest(valid_df, _landing_order(), counts=counts_df)

    return _build_validated_writer(
        warehouse, "upsert", landed, write_valid_rows, warehouse.raw.counted_by()
    )


def upsert_incremental_pulls(
    warehouse: Warehouse, landed: DataFrame
) -> DataStreamWriter:
    """Upsert pulls as incremental loads, ignoring rows older than their feed's high-water mark.

    Pulls must arrive in ascending order but may span batches. The latest period of each pull is saved, seeded
    from the raw table on the first batch. A pull's cutoff depends only on the entries of earlier pulls, so it is
    unaffected by the pull's own batches or by a replay against a partially updated table.

    Whether a row is accepted depends only on its pull and period. The cutoffs and the merge plan are therefore
    computed from the batch's row counts by those columns, and only the merge itself rescans the rows.
    """
    periods_table = warehouse.table(PULL_PERIODS)

    def write_valid_rows(valid_df: DataFrame, counts_df: DataFrame) -> None:
        periods_table.recover()
        warehouse.raw.recover()
        latest_df = pulls_df = stage(
            with_scaled_shuffle_partitions(
                overlap.get_latest_period_per_pull(counts_df)
            ),
            "pulls",
        )
        if periods_table.read().isEmpty():
            latest_df = overlap.get_latest_stored_period(warehouse.raw.read()).union(
                latest_df
            )
        periods_table.keep_newest(latest_df, ["newest_period"])
        cutoffs_df = overlap.compute_pull_cutoffs(periods_table.read(), pulls_df)
        accepted_df = overlap.with_pull_cutoff(valid_df, cutoffs_df).filter(
            overlap.is_at_or_after_cutoff()
        )
        counts_df = overlap.with_pull_cutoff(
            counts_df, cutoffs_df, spread_by="period"
        ).filter(overlap.is_at_or_after_cutoff())
        warehouse.raw.keep_newest(accepted_df, _landing_order(), counts=counts_df)

    count_by = histogram_columns(
        warehouse.raw.layout.group,
        {name: F.col(name) for name in (*PULL_KEY, "period")},
    )
    return _build_validated_writer(
        warehouse, "incremental", landed, write_valid_rows, count_by
    )


def ingest_pages(warehouse: Warehouse, attempts: DataFrame) -> DataStreamWriter:
    """Upsert valid rows from successful page attempts. Log bad pages and invalid rows without failing the stream."""
    attempt_key = (*PAGE_KEY, "attempt")
    pages_df = responses.classify_attempts(responses.page_attempts(attempts))
    failure_reason = responses.describe_failure(responses.failure()).alias("failure")
    entries_df = responses.explode_page_entries(
        pages_df, *attempt_key, failure_reason, keep_empty=True
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        batch_df = stage(batch_df, "entries")
        bad_pages_df = (
            batch_df.filter("failure IS NOT NULL")
            .select(*attempt_key, "failure")
            .distinct()
        )
        valid_df, rejected_df = split_valid(
            batch_df.filter("row_index IS NOT NULL"), *attempt_key, "row_index"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.raw.keep_newest(valid_df, ARRIVAL_ORDER),
            lambda: warehouse.log(BAD_PAGE_LOG).write(run_id, bad_pages_df),
            lambda: warehouse.log(PAGE_REJECT_LOG).write(run_id, rejected_df),
        )

    return for_each_batch(warehouse, "pages", entries_df, process_batch)


def _landing_order() -> list[Column | str]:
    """Return sort keys that rank landed rows above page rows, then by pull order. Only page rows have a page offset."""
    return [F.col("page_offset").isNull(), *PULL_ORDER]


def _build_validated_writer(
    warehouse: Warehouse,
    name: str,
    landed: DataFrame,
    write_valid_rows: Callable[[DataFrame, DataFrame], None],
    count_by: dict[str, Column],
) -> DataStreamWriter:
    """Build a stream writer that validates each batch and logs the rejected rows.

    The valid rows and their counts grouped by ``count_by`` are passed to ``write_valid_rows``.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        valid_df, validation_df = split_valid(batch_df, *DELIVERY_KEY, **count_by)
        validation_df = stage(with_scaled_shuffle_partitions(validation_df), "checked")
        rejected_df = validation_df.filter("missing_fields IS NOT NULL").select(
            *DELIVERY_KEY, "missing_fields"
        )
        counts_df = validation_df.filter("missing_fields IS NULL").select(
            *count_by, "count"
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_valid_rows(valid_df, counts_df),
            lambda: warehouse.log(LANDED_REJECT_LOG).write(run_id, rejected_df),
        )

    return for_each_batch(warehouse, name, landed, process_batch)
