"""Event log for troubleshooting loads: one row per retry, skipped row and failure. Details contain no API keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.ingest.scan import COMPLETE, NO_ROWS
from wattledger.ingest.validation import missing_fields
from wattledger.schemas import REQUEST_KEY
from wattledger.sources import responses


def build_retry_events(attempts: DataFrame, final_attempts: DataFrame) -> DataFrame:
    """Build an event for each attempt before a request's final one (``answer``). All failed with no body to parse."""
    failed = attempts.filter(
        responses.is_retryable() & responses.is_within_retry_limit()
    )
    failed = failed.select(
        *REQUEST_KEY, "attempt", "status", responses.error_detail().alias("detail")
    ).distinct()
    retried = failed.join(
        final_attempts.filter("answer > 0"), list(REQUEST_KEY)
    ).filter("attempt < answer")
    return _build_events(
        retried,
        F.lit("retry"),
        "WARNING",
        F.col("attempt"),
        responses.http_failure_verdict(),
        F.col("detail"),
    )


def skipped_rows(entries: DataFrame) -> DataFrame:
    """Build an event for each invalid entry, with its index in the page and its missing fields."""
    invalid = entries.filter(
        F.col("row_index").isNotNull() & ~F.col("is_valid")
    ).withColumn("kind", F.lit("page"))
    return _build_events(
        invalid,
        F.lit("invalid_row"),
        "WARNING",
        F.col("row_index"),
        F.lit(None),
        missing_fields(),
    )


def build_failure_events(summary: DataFrame) -> DataFrame:
    """Build an event for the request at which each incomplete load stopped.

    A load with no valid rows is logged against its count request.
    """
    has_no_rows = F.col("outcome") == NO_ROWS
    is_count_failure = has_no_rows | F.col("total_rows_reported").isNull()
    failed_loads = summary.filter(F.col("outcome") != COMPLETE).withColumns(
        {
            "kind": F.when(is_count_failure, "count").otherwise("page"),
            "page_offset": F.when(is_count_failure, 0).otherwise(F.col("end_offset")),
        }
    )
    event_type = F.when(has_no_rows, NO_ROWS).otherwise("failed")
    return _build_events(
        failed_loads,
        event_type,
        "ERROR",
        F.lit(0),
        F.col("failure.verdict"),
        F.col("failure.detail"),
    )


def _build_events(
    requests: DataFrame,
    event_type: Column,
    severity: str,
    item_no: Column,
    verdict: Column,
    detail: Column,
) -> DataFrame:
    return requests.select(
        *REQUEST_KEY,
        event_type.alias("event_type"),
        item_no.alias("item_no"),
        F.lit(severity).alias("severity"),
        verdict.cast("string").alias("verdict"),
        detail.alias("detail"),
    )
