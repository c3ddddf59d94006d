"""Fleet and facility reports per feed. Each takes the unit view, which already excludes orphaned readings.

Readings are aggregated by facility and day or month before any window function, so facilities with many
units do not cause task skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.scope import FACILITY_KEY, per_feed
from wattledger.functions.dates import month_start
from wattledger.functions.measures import (
    safe_percent,
    in_outage,
    is_full_outage,
    lost_mwh,
    outage_totals,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import top_n_per_group
from wattledger.operators.runs import consecutive_days_run_id
from wattledger.operators.staging import stage
from wattledger.schemas import FACILITY_COLUMNS

MONTHS_PER_YEAR = 12
# Floating-point sums vary slightly between runs, so round energy to this many decimals before ranking.
ENERGY_DECIMALS = 3


@per_feed
def daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate fleet capacity and outage by day, with counts of affected units and facilities."""
    return readings.groupBy("feed_id", "period_date").agg(
        F.count("*").alias("units"),
        F.count_if(in_outage()).alias("units_in_outage"),
        F.count_distinct(F.when(in_outage(), F.col("facility_id"))).alias(
            "facilities_in_outage"
        ),
        *outage_totals(),
    )


@per_feed
def facility_months(readings: DataFrame) -> DataFrame:
    """Compute days reported, energy lost and outage percentage per facility and month."""
    # A day-of-month bitmask counts distinct days in the same aggregation pass as the sums.
    day_bit = F.expr("shiftleft(1L, dayofmonth(period_date))")
    return readings.groupBy(
        *FACILITY_KEY, month_start("period_date").alias("month_start"), "facility_name"
    ).agg(
        F.bit_count(F.bit_or(day_bit)).cast("long").alias("days_reported"),
        lost_mwh().alias("lost_mwh"),
        safe_percent(F.sum("outage_mw"), F.sum("capacity_mw")).alias("percent_outage"),
    )


@per_feed
def monthly_report(readings: DataFrame) -> DataFrame:
    """Return ``facility_months`` with the outage percentage for the same month of the prior year, if available."""
    month_no = F.year("month_start") * MONTHS_PER_YEAR + F.month("month_start")
    prior_year = (
        Window.partitionBy(*FACILITY_KEY)
        .orderBy(month_no)
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    return facility_months(readings).withColumn(
        "prior_year_percent", F.first("percent_outage").over(prior_year)
    )


@per_feed
def worst_facilities(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top ``count`` facilities by energy lost, with their share of the fleet's loss."""
    month_key = ["feed_id", "month_start"]
    losses = stage(
        facility_months(readings).select(*month_key, *FACILITY_COLUMNS, "lost_mwh"),
        "losses",
    )
    order_by = [F.round("lost_mwh", ENERGY_DECIMALS).desc(), "facility_id"]
    fleet_totals = losses.groupBy(*month_key).agg(F.sum("lost_mwh").alias("fleet_mwh"))
    return (
        top_n_per_group(losses, month_key, order_by, count)
        .join(fleet_totals, month_key)
        .select(
            *month_key,
            "rank_no",
            *FACILITY_COLUMNS,
            "lost_mwh",
            safe_percent("lost_mwh", "fleet_mwh").alias("share_percent"),
        )
    )


@per_feed
def concurrent_spells(readings: DataFrame, min_units: int = 2) -> DataFrame:
    """Find runs of consecutive days on which a facility had at least ``min_units`` units in full outage."""
    day_key = [*FACILITY_KEY, "period_date"]
    full_outages = readings.filter(is_full_outage()).select(*day_key, "generator_id")
    days = (
        full_outages.groupBy(*day_key)
        .agg(F.count("*").alias("units_down"))
        .filter(F.col("units_down") >= min_units)
    )
    days = stage(
        days.withColumn("spell", consecutive_days_run_id(FACILITY_KEY, "period_date")),
        "spell-days",
    )
    runs = lookup_join(full_outages, days, day_key, ["generator_id"]).groupBy(
        *FACILITY_KEY, "spell"
    )
    return runs.agg(
        F.min("period_date").alias("start_date"),
        F.max("period_date").alias("end_date"),
        F.max("units_down").alias("peak_units_down"),
        F.count_distinct("generator_id").alias("units_involved"),
    ).drop("spell")
