"""Track load progress and use it to plan each feed's next load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import documents

LOAD_MODES = ("auto", "full")
REJECT = "reject"
FULL = "full"
RESUME = "resume"
INCREMENTAL = "incremental"


def parse_progress(feeds: DataFrame) -> DataFrame:
    """Parse each feed's ``state_json`` into a progress row.

    Missing, truncated or non-object JSON leaves all fields unset, and a value of the wrong type leaves its
    field unset. A feed with no usable progress falls back to a full load.
    """
    document = documents.parse_document("state_json")
    parsed = feeds.select(
        "feed_id",
        F.when(documents.is_valid_json(document, "state_json"), document).alias(
            "state"
        ),
    )

    def get_state_field(key: str, ddl: str):
        return documents.get_strict_json_field("state", f".{key}", ddl)

    return parsed.select(
        "feed_id",
        F.coalesce(
            get_state_field("full_extract_completed", "boolean"), F.lit(False)
        ).alias("full_extract_completed"),
        get_state_field("next_offset", "bigint").alias("next_offset"),
        F.nullif(get_state_field("last_successful_period", "string"), F.lit("")).alias(
            "last_successful_period"
        ),
        F.lit(None).cast("string").alias("unread_since"),
        get_state_field("last_run_at", "string")
        .try_cast("timestamp")
        .alias("last_run_at"),
    )


def compute_watermarks(raw: DataFrame) -> DataFrame:
    """Return the maximum period (compared as untrimmed strings) and the row count for each feed with stored rows."""
    return raw.groupBy("feed_id").agg(
        F.max("period").alias("stored_period"), F.count("*").alias("raw_rows")
    )


def check_watermarks(progress: DataFrame, raw: DataFrame) -> DataFrame:
    """Check whether each feed's saved watermark matches its latest period in the raw table."""
    stored_period = F.col("stored_period")
    saved_period = F.col("last_successful_period")
    return progress.join(compute_watermarks(raw), "feed_id", "left").select(
        "feed_id",
        stored_period,
        saved_period.alias("saved_period"),
        stored_period.eqNullSafe(saved_period).alias("in_step"),
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
    )


def plan_loads(feeds: DataFrame, progress: DataFrame, raw: DataFrame) -> DataFrame:
    """Determine each feed's ``load_action``, ``start_offset`` and ``cutoff``.

    A feed with no stored rows gets a full load regardless of its saved progress. An incremental load reads back
    to the last loaded day, or further if a previous load was interrupted before reaching its cutoff.
    """
    mode = F.coalesce("requested_mode", F.lit("auto"))
    action_expr = (
        F.when(~mode.isin(*LOAD_MODES), REJECT)
        .when((mode == "full") | F.col("raw_rows").isNull(), FULL)
        .when(F.col("full_extract_completed"), INCREMENTAL)
        .when(F.col("next_offset") > 0, RESUME)
        .otherwise(FULL)
    )
    feed_state = feeds.join(progress, "feed_id", "left").join(
        compute_watermarks(raw), "feed_id", "left"
    )
    action = F.col("load_action")
    cutoff = F.coalesce("unread_since", "last_successful_period", "stored_period")
    return feed_state.withColumn("load_action", action_expr).select(
        "feed_id",
        "endpoint",
        "page_size",
        action,
        F.when(action == RESUME, F.col("next_offset"))
        .when(action != REJECT, 0)
        .alias("start_offset"),
        F.when(action == INCREMENTAL, cutoff).alias("cutoff"),
    )
