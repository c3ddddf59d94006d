"""Predict the remaining duration of an outage.

The median minimizes absolute error, so the model is the exact median of the remaining days in each of a fixed
set of segments. Segments with too few distinct outages fall back to the baseline.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.analytics.series import outage_days
from wattledger.functions.measures import is_full_outage
from wattledger.learning.backtest import DEFAULT_SPLIT, Backtest
from wattledger.learning.features import bucket, with_history_features
from wattledger.operators.joins import lookup_join
from wattledger.operators.ranking import with_lower_median
from wattledger.operators.staging import stage
from wattledger.schemas import READING_KEY

MIN_EPISODES = 20
SEGMENT_COLUMNS = ("feed_id", "down", "planned", "easing", "age")


@per_feed
def backtest_duration(
    outages: DataFrame, split: datetime.date = DEFAULT_SPLIT
) -> Backtest:
    """Fit on outages that ended before ``split`` and compute ``predicted_days`` for examples on or after it.

    The baseline's only feature is whether the unit is in full outage.
    """
    examples = stage(_build_examples(outages), "duration-examples")
    training = examples.filter(F.col("recovery_date") < split)
    segments = training.groupBy(*SEGMENT_COLUMNS).agg(
        F.count_distinct("generator_id", "recovery_date").alias("episodes")
    )
    segments = segments.filter(F.col("episodes") >= MIN_EPISODES)
    medians = _compute_median_days(training, SEGMENT_COLUMNS, "usual_days").join(
        segments, list(SEGMENT_COLUMNS), "left_semi"
    )
    medians = stage(medians, "medians")
    baselines = stage(
        _compute_median_days(training, ["feed_id", "down"], "baseline"), "baselines"
    )

    held_out = lookup_join(
        examples.filter(F.col("period_date") >= split),
        medians,
        SEGMENT_COLUMNS,
        READING_KEY,
        "left",
    )
    held_out = lookup_join(
        held_out, baselines, ["feed_id", "down"], READING_KEY, "left"
    ).fillna({"baseline": 1.0})
    predicted = F.coalesce("usual_days", "baseline").alias("predicted_days")
    scored = held_out.select(
        "feed_id", *READING_KEY, "remaining_days", predicted, "baseline"
    )
    return Backtest(
        "outage_duration",
        "mean_absolute_error",
        scored,
        "remaining_days",
        "predicted_days",
    )


def _build_examples(outages: DataFrame) -> DataFrame:
    """Build one example per reading in an outage with an observed end, with features as of the reading's date."""
    episode_window = Window.partitionBy(*UNIT_KEY, "episode")
    recovery_date = F.when(
        F.bool_and("has_next_day").over(episode_window),
        F.date_add(F.max("period_date").over(episode_window), 1),
    )
    days = outage_days(with_history_features(outages)).withColumn(
        "recovery_date", recovery_date
    )
    is_planned = F.col("rises") >= 2
    days_in_state = F.col("state_days")
    return days.filter(F.col("recovery_date").isNotNull()).select(
        "feed_id",
        *READING_KEY,
        "recovery_date",
        F.datediff("recovery_date", "period_date").alias("remaining_days"),
        is_full_outage().alias("down"),
        is_planned.alias("planned"),
        (F.col("trend") < 0).alias("easing"),
        F.when(
            is_planned, bucket(days_in_state, [2, 3, 4, 8, 12, 16, 20, 25, 30, 36, 42])
        )
        .otherwise(bucket(days_in_state, [8, 21]))
        .alias("age"),
    )


def _compute_median_days(
    training: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    histogram = training.groupBy(*group_columns, "remaining_days").agg(
        F.count("*").alias("examples")
    )
    medians = with_lower_median(histogram, group_columns, "remaining_days", "examples")
    return medians.groupBy(*group_columns).agg(
        F.min("median").cast("double").alias(output_column)
    )
