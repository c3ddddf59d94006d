"""Approximate aggregates from mergeable sketches. Each task shuffles one fixed-size sketch per group, not its rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.scope import per_feed
from wattledger.functions.dates import month_start
from wattledger.functions.measures import in_outage
from wattledger.ingest.validation import valid_rows

# 2**15 HyperLogLog registers give a standard error of 0.6%, so a 5% error is more than eight standard errors.
HLL_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_mw": 0.5, "p90_mw": 0.9, "p99_mw": 0.99}


def _distinct_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_BITS)


@per_feed
def units_in_outage(outages: DataFrame) -> DataFrame:
    """Estimate distinct units in outage per month, and year to date by merging the monthly sketches."""
    monthly_sketches = (
        outages.filter(in_outage())
        .groupBy("feed_id", month_start("period_date").alias("month_start"))
        .agg(
            F.count("*").alias("outage_readings"),
            _distinct_sketch("generator_id").alias("units"),
        )
    )
    ytd_window = Window.partitionBy("feed_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_sketches.select(
        "feed_id",
        "month_start",
        "outage_readings",
        F.hll_sketch_estimate("units").alias("month_units"),
        F.hll_sketch_estimate(F.hll_union_agg("units").over(ytd_window)).alias(
            "year_to_date_units"
        ),
    )


@per_feed
def outage_quantiles(outages: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper quantiles of outages above 0 MW. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "outage_mw", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        outages.filter(F.col("outage_mw") > 0)
        .groupBy("feed_id", month_start("period_date").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def estimate_raw_growth(landed: DataFrame) -> DataFrame:
    """Count each feed's valid landed rows and estimate the number of distinct raw table keys among them."""
    estimate = F.hll_sketch_estimate(
        _distinct_sketch("period", "facility", "generator")
    )
    return (
        valid_rows(landed)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("valid_rows"),
            F.least(estimate, F.count("*")).alias("distinct_keys"),
        )
    )
