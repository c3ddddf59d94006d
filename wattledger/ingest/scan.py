"""Parallel page scans across many feeds, with the same result as paginating each feed sequentially.

A scan is one feed's pass over one pull: a row with ``feed_id``, ``pull_no``, ``page_size``, ``start_offset``,
``total`` and ``cutoff``. All of its pages are parsed in parallel. Aggregations then find the page at which a
sequential reader would have stopped, and later pages are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.ingest.overlap import is_at_or_after_cutoff
from wattledger.ingest.progress import FULL, INCREMENTAL
from wattledger.ingest.validation import is_valid
from wattledger.operators.joins import lookup_join
from wattledger.operators.sizes import select_with_size_bound
from wattledger.operators.staging import stage
from wattledger.schemas import PAGE_KEY, PULL_KEY, REQUEST_KEY
from wattledger.sources import responses

ABORTED = "aborted"
INTERRUPTED = "interrupted"
NO_ROWS = "no_rows"
COMPLETE = "complete"


def plan_full_scans(feeds: DataFrame, attempts: DataFrame) -> DataFrame:
    """Plan a scan from offset 0 for every pull of ``feeds`` that has a total, using the feed's ``cutoff``."""
    settings = feeds.select(
        "feed_id", "page_size", "cutoff", F.lit(0).cast("long").alias("start_offset")
    )
    return stage(responses.get_pull_totals(attempts).join(settings, "feed_id"), "scans")


def get_scanned_pages(
    scans: DataFrame, attempts: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return classified responses for the pages the scans request. Other bodies are neither shuffled nor parsed."""
    bounds = select_with_size_bound(
        scans, *PULL_KEY, "page_size", "start_offset", "total", "cutoff"
    )
    requested = lookup_join(
        responses.page_attempts(attempts), bounds, PULL_KEY, ["page_offset"]
    )
    requested = requested.filter(responses.is_page_aligned()).select(
        *attempts.columns, "page_size", "cutoff"
    )
    return responses.classify_attempts(responses.answers(requested), extra_fields)


def page_answers(scans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return every requested page, with or without a response, with its backoff time and, if successful, its body."""
    received = get_scanned_pages(scans, attempts).select(
        *PAGE_KEY,
        "attempt",
        "status",
        responses.waited_seconds().alias("waited_seconds"),
        responses.is_good().alias("is_good"),
        F.when(responses.is_good(), F.col("body")).alias("body"),
    )
    # Find missing pages with an anti join on keys only, to avoid shuffling the response bodies again.
    attempted = responses.page_attempts(attempts).filter(
        responses.is_within_retry_limit()
    )
    missing = responses.explode_page_offsets(scans).join(
        attempted.select(*PAGE_KEY).distinct(), list(PAGE_KEY), "left_anti"
    )
    return received.unionByName(
        missing.select(*PAGE_KEY, F.lit(False).alias("is_good")),
        allowMissingColumns=True,
    )


def get_scanned_entries(
    scans: DataFrame, attempts: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Explode scanned pages into rows flagged ``is_valid`` and ``is_recent``. Empty pages yield a placeholder row."""
    page_columns = (
        *REQUEST_KEY,
        "attempt",
        "page_size",
        "cutoff",
        responses.failure().alias("failure"),
    )
    entries = responses.explode_page_entries(
        get_scanned_pages(scans, attempts, extra_fields), *page_columns, keep_empty=True
    )
    return entries.withColumns(
        {"is_valid": is_valid(), "is_recent": is_at_or_after_cutoff()}
    )


def summarize_pages(entries: DataFrame) -> DataFrame:
    """Return one row per page response with its row counts and whether pagination continues (``goes_on``).

    Pagination stops at a failed page, or at a page entirely older than the cutoff, because sources list
    the newest period first. A page with no valid rows has no known age, so it does not trigger the cutoff.
    """
    valid = F.col("is_valid")
    pages = entries.groupBy(*REQUEST_KEY, "attempt", "page_size", "failure").agg(
        F.count("row_index").alias("rows_received"),
        F.count_if(valid).alias("rows_valid"),
        (F.count("row_index") - F.count_if(valid)).alias("rows_invalid"),
        F.count_if(valid & F.col("is_recent")).alias("rows_selected"),
        F.max(F.when(valid, F.col("period"))).alias("newest_period"),
    )
    return pages.withColumn(
        "goes_on", F.expr("failure IS NULL AND (rows_selected > 0 OR rows_valid = 0)")
    )


def compute_end_offsets(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute each scan's ``end_offset``: the first offset where pagination stops, or the first past the total.

    The candidates are the start offset and the offset after each ``goes_on`` page. The end is the smallest one that
    is not itself a ``goes_on`` page. This also detects a page with no response, without enumerating every offset.
    """
    current_and_next = F.array(
        F.col("page_offset"), F.col("page_offset") + F.col("page_size")
    )
    offsets = pages.filter("goes_on").select(
        *PULL_KEY, F.posexplode(current_and_next).alias("only_led_to", "offset")
    )
    offsets = offsets.union(scans.select(*PULL_KEY, F.lit(1), "start_offset"))
    candidates = offsets.groupBy(*PULL_KEY, "offset").agg(
        F.min("only_led_to").alias("only_led_to")
    )
    return (
        candidates.filter("only_led_to = 1")
        .groupBy(*PULL_KEY)
        .agg(F.min("offset").alias("end_offset"))
    )


def summarize_scans(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarize each load's scan: ``outcome``, ``failure``, ``error``, ``end_offset`` and counts up to that offset.

    ``scans`` must also have ``load_action`` and ``count_failure``, which is set when a bad response gave no total.
    """
    pages_with_end = lookup_join(
        pages,
        stage(compute_end_offsets(scans, pages), "ends"),
        PULL_KEY,
        ["page_offset"],
    )
    is_last_page = F.col("page_offset") == F.col("end_offset")
    counters = (
        pages_with_end.filter(F.col("page_offset") <= F.col("end_offset"))
        .groupBy(*PULL_KEY)
        .agg(
            F.sum("rows_selected").alias("total_rows_valid"),
            F.sum("rows_invalid").alias("total_rows_invalid"),
            F.count_if(F.col("failure").isNull()).alias("pages_processed"),
            F.count_if("goes_on").alias("pages_passed"),
            F.max(F.when(is_last_page, F.struct("failure"))).alias("last_page"),
        )
    )
    counter_columns = ["total_rows_valid", "total_rows_invalid", "pages_processed"]
    summary = scans.join(counters, list(PULL_KEY), "left").fillna(
        0, [*counter_columns, "pages_passed"]
    )
    summary = summary.withColumn(
        "end_offset", F.col("start_offset") + F.col("pages_passed") * F.col("page_size")
    )

    total = F.col("total")
    action = F.col("load_action")
    failure = F.coalesce("count_failure", "last_page.failure")
    page_failed = (F.col("end_offset") < total) & (
        F.col("last_page").isNull() | failure.isNotNull()
    )
    no_valid_rows = (action == FULL) & (total > 0) & (F.col("total_rows_valid") == 0)
    outcome = (
        F.when(total.isNull() | (failure.verdict == responses.DENIED), ABORTED)
        .when(page_failed, INTERRUPTED)
        .when(no_valid_rows, NO_ROWS)
        .otherwise(COMPLETE)
    )
    reason = F.coalesce(responses.describe_failure(failure), F.lit("no answer"))
    error = (
        F.when(total.isNull(), F.format_string("the count request failed (%s)", reason))
        .when(
            page_failed,
            F.format_string("the page at offset %d failed (%s)", "end_offset", reason),
        )
        .when(no_valid_rows, "the pages hold no valid row")
    )
    return summary.select(
        *PULL_KEY,
        "load_action",
        F.when(action == INCREMENTAL, INCREMENTAL).otherwise(FULL).alias("load_mode"),
        outcome.alias("outcome"),
        total.alias("total_rows_reported"),
        *counter_columns,
        (outcome == INTERRUPTED).cast("long").alias("pages_failed"),
        "start_offset",
        "end_offset",
        "cutoff",
        failure.alias("failure"),
        error.alias("error"),
    )


def page_ledger(scans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Audit each successful page: its row counts, whether it stops an incremental scan, and whether it is short.

    Offsets advance by the page size regardless of the rows received, so a short page means silent data loss.
    """
    pages = stage(
        summarize_pages(get_scanned_entries(scans, attempts)).filter("failure IS NULL"),
        "pages",
    )
    stop_offsets = (
        pages.filter(~F.col("goes_on"))
        .groupBy(*PULL_KEY)
        .agg(F.min("page_offset").alias("stop_offset"))
    )
    pulls = scans.select(*PULL_KEY, "total").join(stop_offsets, list(PULL_KEY), "left")
    expected_rows = F.least("page_size", F.col("total") - F.col("page_offset"))
    return lookup_join(pages, pulls, PULL_KEY, ["page_offset"]).select(
        *PAGE_KEY,
        "rows_received",
        "rows_valid",
        "rows_invalid",
        "rows_selected",
        "newest_period",
        F.col("page_offset").eqNullSafe(F.col("stop_offset")).alias("is_stop"),
        (F.col("rows_received") < expected_rows).alias("is_short"),
    )
