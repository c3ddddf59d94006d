"""Per-feed scoping. Ids are unique only within a feed, so all reports and models process each feed separately."""

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT_KEY = ("feed_id", "generator_id")
FACILITY_KEY = ("feed_id", "facility_id")

Report = TypeVar("Report", bound=Callable)


def per_feed(report: Report) -> Report:
    """Make ``feed_id`` optional for a report keyed by it. If the input lacks the column, the result omits it too."""

    @wraps(report)
    def wrapper(df: DataFrame, *args, **kwargs):
        if "feed_id" in df.columns:
            return report(df, *args, **kwargs)
        return report(
            df.withColumn("feed_id", F.lit(0).cast("long")), *args, **kwargs
        ).drop("feed_id")

    return wrapper
