"""Two-way fixed effects model that splits outage rates into unit effects and fleet-wide date effects.

The effects are fitted by alternating means. An iteration needs only the raw mean per unit and per date, and which
units reported on which dates. A unit's dates form a few contiguous spans, so the readings are reduced to spans once and
each iteration runs over the span boundaries. The sum of a span's date effects is a difference of two prefix sums, and a
unit effect is applied to a whole span by adding it at the start and subtracting it after the end. Every window is
bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.operators.joins import lookup_join
from wattledger.operators.runs import consecutive_days_run_id
from wattledger.operators.staging import stage

_FEED_DAY_KEY = ["feed_id", "period_date"]


@per_feed
def adjusted_rates(outages: DataFrame, passes: int = 10) -> DataFrame:
    """Return each unit's raw ``mean_percent`` and its effect, ``adjusted_percent``, after ``passes`` iterations."""
    daily = outages.groupBy(*_FEED_DAY_KEY).agg(
        F.count("*").alias("units"), F.sum("percent_outage").alias("total")
    )
    daily = stage(daily, "dates")
    boundaries = stage(_get_span_boundaries(outages), "span-ends")
    unit_effects = boundaries.withColumn("adjusted_percent", F.col("mean_percent"))
    for _ in range(passes - 1):
        unit_effects = _with_unit_effects(
            boundaries, stage(_compute_date_effects(daily, unit_effects), "effects")
        )
    aggregations = (
        F.max(name).alias(name)
        for name in ("readings", "mean_percent", "adjusted_percent")
    )
    return unit_effects.groupBy(*UNIT_KEY).agg(*aggregations)


def _get_span_boundaries(outages: DataFrame) -> DataFrame:
    """Return a start row and an end row (``closes`` = 1) per span, with the unit's reading count and mean."""
    runs = outages.withColumn(
        "run", consecutive_days_run_id(UNIT_KEY, "period_date")
    ).groupBy(*UNIT_KEY, "run")
    spans = runs.agg(
        F.array(F.min("period_date"), F.max("period_date")).alias("ends"),
        F.count("*").alias("length"),
        F.sum("percent_outage").alias("total"),
    )
    row_count, total = (
        F.sum(name).over(Window.partitionBy(*UNIT_KEY)) for name in ("length", "total")
    )
    spans = spans.select(
        *UNIT_KEY,
        "ends",
        row_count.alias("readings"),
        (total / row_count).alias("mean_percent")
    )
    return spans.select("*", F.posexplode("ends").alias("closes", "period_date")).drop(
        "ends"
    )


def _compute_date_effects(daily: DataFrame, unit_effects: DataFrame) -> DataFrame:
    """Return exclusive (``before``) and inclusive (``through``) prefix sums of date effects (mean daily residuals)."""
    deltas = unit_effects.groupBy(*_FEED_DAY_KEY).agg(
        F.expr("sum(adjusted_percent * (1 - closes)) AS opening"),
        F.expr("sum(adjusted_percent * closes) AS closing"),
    )
    running_window = Window.partitionBy("feed_id").orderBy("period_date")
    unit_effect_sum = F.sum(F.col("opening") - F.col("closing")).over(
        running_window
    ) + F.col("closing")
    joined = daily.join(deltas, _FEED_DAY_KEY, "left").fillna(0, ["opening", "closing"])
    effects = joined.withColumn(
        "effect", (F.col("total") - unit_effect_sum) / F.col("units")
    )
    prefix_sum = F.sum("effect").over(running_window)
    return effects.select(
        *_FEED_DAY_KEY,
        (prefix_sum - F.col("effect")).alias("before"),
        prefix_sum.alias("through")
    )


def _with_unit_effects(boundaries: DataFrame, date_effects: DataFrame) -> DataFrame:
    """Add ``adjusted_percent``: each unit's mean percentage minus the mean effect of the dates it reported on."""
    date_effect_sum = F.sum(F.expr("if(closes = 1, through, -before)")).over(
        Window.partitionBy(*UNIT_KEY)
    )
    joined = lookup_join(boundaries, date_effects, _FEED_DAY_KEY, ["generator_id"])
    return joined.withColumn(
        "adjusted_percent", F.col("mean_percent") - date_effect_sum / F.col("readings")
    )
