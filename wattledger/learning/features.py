"""Point-in-time features from a unit's readings up to and including each day, with no look-ahead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.outlook import unit_state
from wattledger.analytics.series import adjacent_day_value, unit_window
from wattledger.functions.measures import in_outage

# The prior for a new unit is one outage start in this many days. Its own history soon outweighs the prior.
PRIOR_DAYS_PER_START = 40


def bucket(value: Column, bounds: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending ``bounds`` less than or equal to ``value``."""
    return sum((value >= bound).cast("int") for bound in bounds)


def with_history_features(outages: DataFrame) -> DataFrame:
    """Add these features to each reading:

    - ``state``: available, reduced or down, and ``state_days``: the number of consecutive days in that state
    - ``trend``: the sign of the day-over-day change in outage percentage
    - ``rises``: days in the current outage on which the percentage increased; planned outages ramp up slowly
    - ``start_rate``: the smoothed fraction of the unit's available days to date that were followed by an outage
    """
    percent = F.col("percent_outage")
    day = F.col("period_date")
    history_window = unit_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = outages.select(
        "feed_id",
        "period_date",
        "generator_id",
        "percent_outage",
        unit_state().alias("state"),
    )
    df = df.withColumns(
        {
            "state_before": adjacent_day_value("state", -1),
            "trend": F.coalesce(
                F.signum(percent - adjacent_day_value(percent, -1)), F.lit(0)
            ).cast("int"),
        }
    )

    was_available = F.col("state_before") == 0
    is_rising = (F.col("state_before") > 0) & (F.col("trend") > 0)
    state_start_date = F.max(
        F.when(~F.col("state").eqNullSafe(F.col("state_before")), day)
    ).over(history_window)
    outage_starts = F.count_if(was_available & in_outage()).over(history_window)
    available_days = F.count_if(was_available).over(history_window)
    df = df.withColumns(
        {
            "state_days": F.datediff(day, state_start_date) + 1,
            "start_rate": (outage_starts + 1) / (available_days + PRIOR_DAYS_PER_START),
            "all_rises": F.count_if(is_rising).over(history_window),
        }
    )
    rises_before_outage = F.coalesce(
        F.max(F.when(~in_outage(), F.col("all_rises"))).over(history_window), F.lit(0)
    )
    return df.withColumn("rises", F.col("all_rises") - rises_before_outage).drop(
        "state_before", "all_rises"
    )
