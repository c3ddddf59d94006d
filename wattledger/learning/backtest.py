"""Backtest results: predictions on held-out days, with error metrics for the model and a baseline."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.reporting import log_result

DEFAULT_SPLIT = datetime.date(2024, 7, 1)

METRICS: dict[str, Callable[[Column], Column]] = {
    "mean_squared_error": lambda error: F.avg(error * error),
    "root_mean_squared_error": lambda error: F.sqrt(F.avg(error * error)),
    "mean_absolute_error": lambda error: F.avg(F.abs(error)),
}


@dataclass(frozen=True)
class Backtest:
    """Held-out ``examples`` with a ``baseline`` column and the columns named by ``actual`` and ``predicted``."""

    model_name: str
    metric: str
    examples: DataFrame
    actual: str
    predicted: str

    def drop(self, column: str) -> "Backtest":
        return replace(self, examples=self.examples.drop(column))

    def predictions(self) -> DataFrame:
        return self.examples.drop("baseline")

    def errors(self) -> DataFrame:
        """Return one row with the model and baseline errors over all examples."""
        metric_fn = METRICS[self.metric]
        actual = F.col(self.actual).cast("double")
        return self.examples.select(
            F.lit(self.model_name).alias("model_name"),
            F.lit(self.metric).alias("metric"),
            F.count("*").alias("examples"),
            metric_fn(F.col(self.predicted) - actual).alias("model_error"),
            metric_fn(F.col("baseline") - actual).alias("baseline_error"),
        )

    def report(self) -> "Backtest":
        """Log the model and baseline errors."""
        log_result(
            "{}: {} over {} examples is {}; the baseline's is {}".format(
                *self.errors().first()
            )
        )
        return self
