"""Feed analytics from landed rows and recorded attempts: revisions, renames, delivery lag and failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.casts import strict_date
from wattledger.functions.columns import pushdown_barrier
from wattledger.functions.dates import utc_day
from wattledger.ingest.validation import valid_rows
from wattledger.model.normalize import filter_usable_rows, with_identity_columns
from wattledger.operators.components import connected_components
from wattledger.operators.joins import lookup_join
from wattledger.operators.merge import keep_last
from wattledger.operators.ranking import with_lower_median
from wattledger.operators.runs import (
    crowded_keys,
    find_value_runs_with_skew,
    find_value_runs,
)
from wattledger.operators.staging import stage
from wattledger.schemas import MEASURES, PULL_ORDER, READING_KEY
from wattledger.sources import responses


def compute_feed_reliability(attempts: DataFrame) -> DataFrame:
    """Count each feed's requests that were retried, recovered, exhausted their retries or were denied."""
    was_retried = F.col("attempt") > 0
    return (
        responses.answers(attempts)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(was_retried).alias("retried"),
            F.count_if(was_retried & responses.is_http_success()).alias("recovered"),
            F.count_if(responses.is_retryable()).alias("exhausted"),
            F.count_if(responses.is_access_denied()).alias("denied"),
            F.sum(responses.waited_seconds()).alias("waited_seconds"),
        )
    )


def build_reading_history(landed: DataFrame) -> DataFrame:
    """Return every version of each reading's measures, with its valid pull range and delivery count."""
    key_columns = ["feed_id", *READING_KEY]
    skewed_keys = crowded_keys(
        with_identity_columns(landed), ["feed_id", "generator_id"]
    )
    return find_value_runs_with_skew(
        filter_usable_rows(landed), key_columns, PULL_ORDER, MEASURES, skewed_keys
    ).select(
        *key_columns,
        F.col("run_no").cast("int").alias("version_no"),
        *MEASURES,
        F.col("pull_no").alias("from_pull"),
        F.col("next_start.pull_no").alias("to_pull"),
        F.col("run_rows").alias("deliveries"),
    )


def compute_delivery_lags(landed: DataFrame) -> DataFrame:
    """Compute each feed's delivery lag in days and how far it is behind the freshest feed.

    The exact median is computed from a histogram of lags, which avoids sorting a feed's readings.
    """
    readings = (
        filter_usable_rows(landed)
        .groupBy("feed_id", *READING_KEY)
        .agg(F.min("landed_at").alias("first_landed"))
    )
    lag = F.datediff(utc_day("first_landed"), "period_date").alias("lag")
    histogram = readings.groupBy("feed_id", lag).agg(
        F.count("*").alias("readings"), F.max("period_date").alias("newest_date")
    )
    feed_lags = (
        with_lower_median(histogram, ["feed_id"], "lag", "readings")
        .groupBy("feed_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("median").alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.max("newest_date").alias("newest_date"),
        )
    )
    feed_lags = stage(feed_lags, "feed-lags")
    global_max_date = feed_lags.select(F.max("newest_date")).scalar()
    return feed_lags.withColumn(
        "days_behind", F.datediff(global_max_date, "newest_date")
    )


def build_name_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of facility names, each valid from its first date until the next name starts."""
    facility_key = ["feed_id", "facility_id"]
    names = with_identity_columns(valid_rows(landed)).select(
        *facility_key,
        *PULL_ORDER,
        "facility_name",
        pushdown_barrier(period_date=strict_date("period")),
    )
    daily_names = keep_last(
        names.filter(F.col("period_date").isNotNull()),
        [*facility_key, "period_date"],
        PULL_ORDER,
    )
    return find_value_runs(
        daily_names, facility_key, ["period_date"], ["facility_name"]
    ).select(
        *facility_key,
        F.col("period_date").alias("valid_from"),
        F.col("next_start.period_date").alias("valid_to"),
        "facility_name",
    )


def resolve_facility_identities(landed: DataFrame) -> DataFrame:
    """Group facility ids into connected components, linked transitively by shared names.

    Each id gets an edge only to the minimum id for a name, so the edge count for a very common name is
    linear in its number of ids rather than quadratic.
    """
    aliases = with_identity_columns(valid_rows(landed)).select(
        "facility_id", F.lower("facility_name").alias("name")
    )
    aliases = stage(aliases.distinct(), "aliases")
    min_ids = stage(
        aliases.groupBy("name").agg(F.min("facility_id").alias("hub")), "hubs"
    )
    roots = connected_components(
        lookup_join(aliases, min_ids, ["name"], ["facility_id"]), "facility_id", "hub"
    )

    self_roots = aliases.select("facility_id", F.col("facility_id").alias("root"))
    members = (
        self_roots.union(roots)
        .groupBy("facility_id")
        .agg(F.min("root").alias("group_id"))
    )
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    return lookup_join(members, sizes, ["group_id"], ["facility_id"], "left").select(
        "facility_id",
        "group_id",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )
