"""Late-arriving data handling for incremental loads: reread the last loaded day and ignore older revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.ingest.progress import compute_watermarks
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage
from wattledger.operators.task_sizes import with_scaled_shuffle_partitions
from wattledger.schemas import PULL_KEY, PULL_ORDER


def is_at_or_after_cutoff(period_col: str = "period") -> Column:
    """Check whether the period is at or after ``cutoff``, comparing untrimmed strings. True if either is null."""
    return F.coalesce(F.col(period_col) >= F.col("cutoff"), F.lit(True))


def with_stored_cutoff(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Add a ``cutoff`` column with each feed's latest stored period, or null if the feed has no stored rows."""
    cutoffs = compute_watermarks(raw).select(
        "feed_id", F.col("stored_period").alias("cutoff")
    )
    return lookup_join(df, stage(cutoffs, "cutoffs"), ["feed_id"], PULL_ORDER, "left")


def get_latest_period_per_pull(valid_df: DataFrame) -> DataFrame:
    """Return each pull's ``newest_period``, along with its ``oldest_period`` for detecting late rows."""
    return valid_df.groupBy(*PULL_KEY).agg(
        F.max("period").alias("newest_period"), F.min("period").alias("oldest_period")
    )


def get_latest_stored_period(raw: DataFrame) -> DataFrame:
    """Apply ``get_latest_period_per_pull`` to the raw table, with a null ``pull_no`` that sorts before every pull."""
    return get_latest_period_per_pull(
        raw.withColumn("pull_no", F.lit(None).cast("int"))
    )


def compute_pull_cutoffs(
    latest_periods: DataFrame, pull_ranges: DataFrame | None = None
) -> DataFrame:
    """Compute each pull's ``cutoff``: the maximum ``newest_period`` over earlier pulls of the same feed.

    The running maximum is computed over one row per pull rather than all of the feed's rows. If ``pull_ranges``
    (the output of ``get_latest_period_per_pull`` for the input rows) is given, pulls with no late rows are omitted
    and get a null cutoff when joined. This filters out the same rows with a smaller lookup table.
    """
    prior_pulls_window = (
        Window.partitionBy("feed_id")
        .orderBy("pull_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = latest_periods.select(
        *PULL_KEY, F.max("newest_period").over(prior_pulls_window).alias("cutoff")
    )
    if pull_ranges is not None:
        cutoffs = (
            cutoffs.join(pull_ranges, list(PULL_KEY))
            .filter(~is_at_or_after_cutoff("oldest_period"))
            .select(*cutoffs.columns)
        )
    return stage(with_scaled_shuffle_partitions(cutoffs), "cutoffs")


def with_pull_cutoff(
    df: DataFrame,
    latest_periods: DataFrame,
    pull_ranges: DataFrame | None = None,
    spread_by: str = "row_seq",
) -> DataFrame:
    """Add the ``cutoff`` of each row's pull. See ``compute_pull_cutoffs``, and ``lookup_join`` for ``spread_by``.

    To reuse the cutoffs across several tables, pass the output of ``compute_pull_cutoffs`` as ``latest_periods``.
    """
    cutoffs = (
        latest_periods
        if "cutoff" in latest_periods.columns
        else compute_pull_cutoffs(latest_periods, pull_ranges)
    )
    return lookup_join(df, cutoffs, PULL_KEY, [spread_by], "left")
