"""Forecast each facility's outage percentage one week ahead.

The baseline is a linear regression on the value from one week earlier. A ridge regression then fits the baseline's
residuals using the facility's recent trend, its long-run mean and seasonality. The penalty scales inversely with the
number of training examples, so a small fleet stays close to the baseline and a large one is barely regularized.
"""

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.analytics.scope import FACILITY_KEY, per_feed
from wattledger.functions.measures import FULL_OUTAGE_PERCENT, SUM_DECIMALS
from wattledger.learning.backtest import DEFAULT_SPLIT, Backtest
from wattledger.learning.regression import (
    compute_moments,
    compute_product_sums,
    fit_ridge_weights,
)
from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage

HORIZON_DAYS = 7
PRIOR_EXAMPLES = 20_000
DAYS_PER_YEAR = 365.25
SLOW_RISE_PERCENT = 5
KNOWN_COLUMNS = (
    "feed_id",
    "period_date",
    "facility_id",
    "actual_percent",
    "earlier_percent",
)


@per_feed
def backtest_forecast(
    facility_days: DataFrame, split: datetime.date = DEFAULT_SPLIT
) -> Backtest:
    """Train on the facility view before ``split`` and predict ``forecast_percent`` starting one week after it."""
    examples = stage(_build_examples(facility_days), "forecast-examples")
    feature_cols = [name for name in examples.columns if name not in KNOWN_COLUMNS]
    train_df = examples.where(F.col("period_date") < split)
    sums = compute_product_sums(
        train_df, ["actual_percent", "earlier_percent", *feature_cols]
    )
    fits = stage(
        sums.select(
            "feed_id",
            F.pandas_udf(_fit_per_feed, "array<double>")("products").alias("fit"),
        ),
        "fits",
    )

    test_df = examples.where(
        F.col("period_date") >= split + datetime.timedelta(days=HORIZON_DAYS)
    )
    coefs = F.col("fit")
    lagged_percent = F.col("earlier_percent")
    baseline = F.coalesce(coefs[0] + coefs[1] * lagged_percent, lagged_percent)
    correction = sum(
        (F.col(name) * coefs[index] for index, name in enumerate(feature_cols, 3)),
        coefs[2],
    )
    forecast = (baseline + F.coalesce(correction, F.lit(0.0))).alias("forecast_percent")
    scored_df = lookup_join(
        test_df, fits, ["feed_id"], ["period_date", "facility_id"], "left"
    ).select(
        "feed_id",
        "period_date",
        "facility_id",
        "actual_percent",
        forecast,
        baseline.alias("baseline"),
    )
    return Backtest(
        "facility_forecast",
        "root_mean_squared_error",
        scored_df,
        "actual_percent",
        "forecast_percent",
    )


def _build_examples(facility_days: DataFrame) -> DataFrame:
    """Build one example per facility day with a record a week earlier, using history up to that record as features."""
    window = Window.partitionBy(*FACILITY_KEY).orderBy(F.unix_date("period_date"))
    level = F.least(
        F.greatest("percent_outage", F.lit(0.0)), F.lit(FULL_OUTAGE_PERCENT)
    )

    def compute_level_change(days: int) -> Column:
        # Round so that floating-point error between two equal sums is not treated as an increase.
        difference = level - F.first(level).over(window.rangeBetween(-days, -days))
        return F.round(F.coalesce(difference, F.lit(0.0)), SUM_DECIMALS)

    history_df = facility_days.select(
        "feed_id",
        F.date_add("period_date", HORIZON_DAYS).alias("period_date"),
        "facility_id",
        F.first("percent_outage")
        .over(window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS))
        .alias("actual_percent"),
        F.col("percent_outage").alias("earlier_percent"),
        level.alias("level"),
        F.avg(level).over(window).alias("long_run_mean"),
        compute_level_change(1).alias("day_change"),
        compute_level_change(HORIZON_DAYS).alias("week_change"),
    )
    level, day_change = F.col("level"), F.col("day_change")
    is_ramping = (
        (day_change > 0)
        & (day_change < SLOW_RISE_PERCENT)
        & (F.round(level, SUM_DECIMALS) > day_change)
    )
    angle = F.dayofyear("period_date") * (2 * math.pi / DAYS_PER_YEAR)
    return history_df.where(F.col("actual_percent").isNotNull()).withColumns(
        {
            "level_squared": level * level,
            "ramping": is_ramping.cast("double"),
            "easing": F.least(day_change, F.lit(0.0)),
            "yearly_sin": F.sin(angle),
            "yearly_cos": F.cos(angle),
            "half_yearly_sin": F.sin(angle * 2),
            "half_yearly_cos": F.cos(angle * 2),
        }
    )


def _fit_per_feed(products: pd.Series) -> pd.Series:
    return pd.Series(
        [_fit_coefficients(*compute_moments(sums)) for sums in products], dtype=object
    )


def _fit_coefficients(
    count: float, means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Return the baseline intercept and slope, then the ridge intercept and weights, or None if the lag is constant.

    The variables are ordered as the actual percentage, its one-week lag, then the features.
    """
    if not covariances[1, 1]:
        return None
    slope = covariances[0, 1] / covariances[1, 1]
    residual_covariances = covariances[0, 2:] - slope * covariances[1, 2:]
    weights = fit_ridge_weights(
        covariances[2:, 2:], residual_covariances, PRIOR_EXAMPLES / count
    )
    return [means[0] - slope * means[1], slope, -weights @ means[2:], *weights]
