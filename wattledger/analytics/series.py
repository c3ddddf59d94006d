"""Time series reports on each unit's readings.

A unit has at most one reading per day, so window partitions are bounded by the date range regardless of fleet size.
Each report needs at most one shuffle, by unit.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.functions.columns import any_of
from wattledger.functions.measures import (
    FULL_OUTAGE_PERCENT,
    safe_percent,
    in_outage,
    lost_mwh,
)
from wattledger.operators.runs import consecutive_days_run_id, find_value_runs
from wattledger.schemas import MEASURES, READING_KEY

PERCENT_TOLERANCE = 0.5


def unit_window() -> WindowSpec:
    return Window.partitionBy(*UNIT_KEY).orderBy("period_date")


def adjacent_day_value(column: Column | str, offset: int) -> Column:
    """Return the unit's ``column`` on the previous (``offset`` -1) or next (1) day, or null if that day is missing."""
    is_adjacent = (
        F.datediff(F.lead("period_date", offset).over(unit_window()), "period_date")
        == offset
    )
    return F.when(is_adjacent, F.lead(column, offset).over(unit_window()))


@per_feed
def rolling_rate(outages: DataFrame, days: int = 30) -> DataFrame:
    """Compute the outage percentage over a trailing window of ``days`` calendar days ending at each reading.

    Each window is summed independently, so one with no outages is exactly 0, without a running total's rounding error.
    """
    window = (
        Window.partitionBy(*UNIT_KEY)
        .orderBy(F.unix_date("period_date"))
        .rangeBetween(1 - days, 0)
    )
    percent = safe_percent(
        F.sum("outage_mw").over(window), F.sum("capacity_mw").over(window)
    )
    return outages.select(
        "feed_id",
        *READING_KEY,
        F.count("*").over(window).alias("window_readings"),
        percent.alias("rolling_percent"),
    )


@per_feed
def outage_days(outages: DataFrame) -> DataFrame:
    """Return the readings in outage, with an ``episode`` id and a flag for whether the next day has a reading."""
    flagged = outages.withColumn(
        "has_next_day", adjacent_day_value("period_date", 1).isNotNull()
    )
    return flagged.filter(in_outage()).withColumn(
        "episode", consecutive_days_run_id(UNIT_KEY, "period_date")
    )


@per_feed
def episodes(outages: DataFrame) -> DataFrame:
    """Group consecutive outage days into episodes. ``recovered`` is false if the following day has no reading."""
    return (
        outage_days(outages)
        .groupBy(*UNIT_KEY, "episode")
        .agg(
            F.min("period_date").alias("start_date"),
            F.max("period_date").alias("end_date"),
            F.count("*").cast("int").alias("duration_days"),
            F.max("percent_outage").alias("peak_percent"),
            lost_mwh().alias("lost_mwh"),
            F.bool_and("has_next_day").alias("recovered"),
        )
        .drop("episode")
    )


@per_feed
def gaps(outages: DataFrame) -> DataFrame:
    """Find missing date ranges between a unit's readings, with the outage percentage before and after each gap."""
    pairs = outages.select(
        *UNIT_KEY,
        F.date_add("period_date", 1).alias("gap_start"),
        F.date_sub(F.lead("period_date").over(unit_window()), 1).alias("gap_end"),
        F.col("percent_outage").alias("percent_before"),
        F.lead("percent_outage").over(unit_window()).alias("percent_after"),
    )
    missing_days = F.datediff("gap_end", "gap_start") + 1
    return pairs.filter(missing_days > 0).select(
        *UNIT_KEY,
        "gap_start",
        "gap_end",
        missing_days.alias("missing_days"),
        "percent_before",
        "percent_after",
    )


@per_feed
def capacity_ratings(outages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of unit capacities, each valid from its first reading until the next one starts."""
    ratings = find_value_runs(outages, UNIT_KEY, ["period_date"], ["capacity_mw"])
    return ratings.select(
        *UNIT_KEY,
        F.col("period_date").alias("valid_from"),
        F.col("next_start.period_date").alias("valid_to"),
        "capacity_mw",
        F.lag("capacity_mw").over(unit_window()).alias("previous_capacity_mw"),
        F.col("run_rows").alias("readings"),
    )


def measure_violation_rules() -> dict[str, Column]:
    """Return predicates that detect out-of-range or inconsistent measures, keyed by rule name."""
    capacity, outage, percent = map(F.col, MEASURES)
    return {
        "negative": any_of(measure < 0 for measure in (capacity, outage, percent)),
        "outage_over_capacity": outage > capacity,
        "percent_over_100": percent > FULL_OUTAGE_PERCENT,
        "zero_capacity": capacity == 0,
        "percent_mismatch": F.abs(percent - safe_percent(outage, capacity))
        > PERCENT_TOLERANCE,
    }


@per_feed
def measure_findings(outages: DataFrame) -> DataFrame:
    """Return one row per reading and violated rule, without a shuffle. No quality gate enforces these rules."""
    rules = measure_violation_rules()
    violations = F.array(
        *(F.when(condition, rule_name) for rule_name, condition in rules.items())
    )
    invalid_readings = outages.filter(any_of(rules.values()))
    findings = invalid_readings.select(
        "feed_id", *READING_KEY, F.explode(violations).alias("finding"), *MEASURES
    )
    return findings.filter(F.col("finding").isNotNull())
