"""Detect readings that are within range but look like reporting errors.

A reading is flagged when its percentage is inconsistent with its megawatts, its capacity differs from the rolling
median, or its percentage falls outside the range of the previous and next readings. A flag alone is not enough,
since some units really do trip for a single day. The job therefore estimates how often each unit shows the same
pattern, using the fleet's rate as a prior while the unit's history is short, and scores each reading by the rarity
of its pattern and the size of its deviation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.outlook import unit_state
from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.analytics.series import (
    PERCENT_TOLERANCE,
    measure_violation_rules,
    unit_window,
)
from wattledger.functions.columns import any_of
from wattledger.functions.measures import safe_percent
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import number_rows
from wattledger.operators.staging import stage
from wattledger.schemas import OUTAGE_COLUMNS, READING_KEY

PRIOR_READINGS = 365
# The expected capacity is the rolling median over a reading and up to this many readings on each side.
NEIGHBOUR_READINGS = 7
PATTERN_COLUMNS = ("reason", "state_before", "state", "state_after")


@per_feed
def score_suspects(outages: DataFrame) -> DataFrame:
    """Score the anomalous in-range readings and rank them within each feed, highest score first.

    ``reason`` is the anomaly type and ``deviation`` its size in percentage points. ``pattern_rate`` is the estimated
    fraction of the unit's other readings with the same pattern; a lower rate gives a higher ``score``.
    """
    out_of_range = any_of(
        rule
        for name, rule in measure_violation_rules().items()
        if name != "percent_mismatch"
    )
    in_range = outages.filter(~out_of_range)
    anomalies = stage(_find_anomalous_readings(in_range), "odd-readings")

    reading_counts = in_range.groupBy("feed_id").agg(
        F.count("*").alias("fleet_readings")
    )
    pattern_counts = anomalies.groupBy("feed_id", *PATTERN_COLUMNS).agg(
        F.count("*").alias("fleet_cases")
    )
    fleet_stats = stage(pattern_counts.join(reading_counts, "feed_id"), "fleet")
    anomalies = anomalies.withColumn(
        "other_cases",
        F.count("*").over(Window.partitionBy(*UNIT_KEY, *PATTERN_COLUMNS)) - 1,
    )
    prior_count = PRIOR_READINGS * F.col("fleet_cases") / F.col("fleet_readings")
    rate = (F.col("other_cases") + prior_count) / (
        F.col("unit_readings") + PRIOR_READINGS
    )

    scored = lookup_join(
        anomalies, fleet_stats, ["feed_id", *PATTERN_COLUMNS], READING_KEY
    ).withColumn("pattern_rate", rate)
    score = -F.log10("pattern_rate") * F.log10(1 + F.col("deviation"))
    scored = scored.select(
        "feed_id",
        *OUTAGE_COLUMNS,
        "reason",
        "deviation",
        "pattern_rate",
        score.alias("score")
    )
    ranked = number_rows(
        scored, [F.desc("score"), *READING_KEY], ["feed_id"], name="rank_no"
    )
    return ranked.select("rank_no", *scored.columns)


def _find_anomalous_readings(readings: DataFrame) -> DataFrame:
    window = unit_window().rowsBetween(-NEIGHBOUR_READINGS, NEIGHBOUR_READINGS)
    readings = readings.withColumns(
        {"state": unit_state(), "nearby": F.collect_list("capacity_mw").over(window)}
    )
    readings = readings.withColumn(
        "usual_mw", F.expr("sort_array(nearby)[(size(nearby) - 1) div 2]")
    ).drop("nearby")
    capacity, percent, (before, after) = (
        F.col("capacity_mw"),
        F.col("percent_outage"),
        _neighbour_values("percent_outage"),
    )
    deviations = {
        "percent_contradicts_megawatts": F.abs(
            percent - safe_percent("outage_mw", capacity)
        ),
        "unusual_capacity": safe_percent(
            F.abs(capacity - F.col("usual_mw")), F.greatest(capacity, "usual_mw")
        ),
        "one_day_outage_jump": (
            F.abs(percent - before) + F.abs(percent - after) - F.abs(after - before)
        )
        / 2,
    }
    enriched = readings.withColumns(
        {
            **deviations,
            **dict(zip(("state_before", "state_after"), _neighbour_values("state"))),
            "unit_readings": F.count("*").over(Window.partitionBy(*UNIT_KEY)),
        }
    )
    flags = {name: F.col(name) > PERCENT_TOLERANCE for name in deviations}
    first_anomaly = {
        "reason": F.coalesce(*(F.when(flag, name) for name, flag in flags.items())),
        "deviation": F.coalesce(
            *(F.when(flag, F.col(name)) for name, flag in flags.items())
        ),
    }
    return (
        enriched.filter(any_of(flags.values()))
        .withColumns(first_anomaly)
        .drop(*deviations)
    )


def _neighbour_values(column: str) -> tuple[Column, Column]:
    """Return the unit's previous and next values, ignoring date gaps. If one is missing, use the other for both."""
    before = F.lag(column).over(unit_window())
    after = F.lead(column).over(unit_window())
    return F.coalesce(before, after, column), F.coalesce(after, before, column)
