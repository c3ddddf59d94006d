"""Audit queries for recorded HTTP attempts and application logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.analytics.feeds import compute_feed_reliability
from wattledger.functions import text
from wattledger.ingest import scan
from wattledger.ingest.progress import parse_progress
from wattledger.schemas import ATTEMPT_KEY, PAGE_KEY
from wattledger.sources import responses
from wattledger.sources.dataset import read_table


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page of each pull that reports a total, with its final attempt and, if successful, its body."""
    feeds = read_table(spark, data_dir, "feeds").withColumn(
        "cutoff", F.lit(None).cast("string")
    )
    attempts = _read_attempts(spark, data_dir)
    return scan.page_answers(scan.plan_full_scans(feeds, attempts), attempts)


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded attempt, adding a successful page's row count or a successful count request's total."""
    classified = responses.classify_attempts(_read_attempts(spark, data_dir))
    row_count = F.array_size("entries").cast("long").alias("row_count")
    total = F.col("total").alias("reported_total")
    return classified.select(*ATTEMPT_KEY, "verdict", row_count, total).distinct()


def page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable message for each attempt that hit a network or HTTP error, with API keys redacted."""
    failed_attempts = _read_attempts(spark, data_dir).filter(
        ~responses.is_http_success()
    )
    return failed_attempts.select(
        *ATTEMPT_KEY, "status", responses.error_detail().alias("detail")
    ).distinct()


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful page responses into rows of string fields, each with its position in the pull."""
    pages = responses.classify_attempts(
        responses.answers(responses.page_attempts(_read_attempts(spark, data_dir)))
    )
    return responses.explode_page_entries(pages, *PAGE_KEY)


def page_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per successful page, flagging where a scan back to the feed's saved watermark would stop."""
    feeds = read_table(spark, data_dir, "feeds")
    attempts = _read_attempts(spark, data_dir)
    cutoffs = parse_progress(feeds).select(
        "feed_id", F.col("last_successful_period").alias("cutoff")
    )
    return scan.page_ledger(
        scan.plan_full_scans(feeds.join(cutoffs, "feed_id"), attempts), attempts
    )


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of retried, recovered and failed requests per feed."""
    return compute_feed_reliability(_read_attempts(spark, data_dir))


def redact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact API keys from every log line so that the logs can be retained or shared."""
    log_lines = read_table(spark, data_dir, "app_logs").withColumn(
        "masked", text.redact_keys("message")
    )
    was_changed = ~F.col("masked").eqNullSafe(F.col("message"))
    return log_lines.select(
        "line_id", F.col("masked").alias("message"), was_changed.alias("was_changed")
    )


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")
