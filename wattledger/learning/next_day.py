"""Predict the probability that a unit is in outage the next day.

Examples are grouped into a fixed set of segments by the previous day's features. A segment's probability is its
training outage rate, shrunk towards the baseline when it has few examples (the posterior mean under a beta prior).
Fitting is therefore a single aggregation, regardless of data size.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.analytics.scope import per_feed
from wattledger.analytics.series import adjacent_day_value
from wattledger.functions.measures import in_outage
from wattledger.learning.backtest import DEFAULT_SPLIT, Backtest
from wattledger.learning.features import bucket, with_history_features
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage
from wattledger.schemas import READING_KEY

PRIOR_EXAMPLES = 10
SEGMENT_COLUMNS = (
    "feed_id",
    "was_out",
    "depth",
    "trend",
    "age",
    "planned",
    "proneness",
)


@per_feed
def backtest_next_day(
    outages: DataFrame, split: datetime.date = DEFAULT_SPLIT
) -> Backtest:
    """Fit on examples before ``split`` and predict a ``probability`` for examples on or after it.

    The baseline's only feature is whether the unit was in outage the previous day.
    """
    examples = stage(_build_examples(outages), "next-day-examples")
    training = examples.filter(F.col("period_date") < split)
    counts = training.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("seen"), F.count_if("in_outage").alias("hits")
    )
    counts = stage(counts, "situations")
    baselines = counts.groupBy("feed_id", "was_out").agg(
        (F.sum("hits") / F.sum("seen")).alias("baseline")
    )

    held_out = lookup_join(
        examples.filter(F.col("period_date") >= split),
        counts,
        SEGMENT_COLUMNS,
        READING_KEY,
        "left",
    )
    held_out = lookup_join(
        held_out, baselines, ["feed_id", "was_out"], READING_KEY, "left"
    )
    held_out = held_out.fillna({"seen": 0, "hits": 0, "baseline": 0.5})
    probability = (F.col("hits") + PRIOR_EXAMPLES * F.col("baseline")) / (
        F.col("seen") + PRIOR_EXAMPLES
    )
    scored = held_out.select(
        "feed_id",
        *READING_KEY,
        "in_outage",
        probability.alias("probability"),
        "baseline"
    )
    return Backtest(
        "next_day_outage", "mean_squared_error", scored, "in_outage", "probability"
    )


def _build_examples(outages: DataFrame) -> DataFrame:
    """Build one example per reading that has a previous-day reading, with features as of that previous day."""
    days = with_history_features(outages).withColumn(
        "next_percent", adjacent_day_value("percent_outage", 1)
    )
    return days.filter(F.col("next_percent").isNotNull()).select(
        "feed_id",
        F.date_add("period_date", 1).alias("period_date"),
        "generator_id",
        in_outage("next_percent").alias("in_outage"),
        in_outage().alias("was_out"),
        bucket(F.col("percent_outage"), [10, 100]).alias("depth"),
        "trend",
        bucket(F.col("state_days"), [2, 8, 21, 35]).alias("age"),
        (F.col("rises") >= 2).alias("planned"),
        bucket(F.col("start_rate"), [0.015, 0.03, 0.06]).alias("proneness"),
    )
