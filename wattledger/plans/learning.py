"""Forecasts, clusters and anomaly scores. Each forecast also logs its model and baseline errors."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from wattledger.learning.duration import backtest_duration
from wattledger.learning.forecast import backtest_forecast
from wattledger.learning.next_day import backtest_next_day
from wattledger.learning.profiles import cluster_units
from wattledger.learning.suspects import score_suspects
from wattledger.reporting import log_result
from wattledger.sources.dataset import read_model, read_outages


def next_day_outage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead outage probability for each held-out reading."""
    return backtest_next_day(read_outages(spark, data_dir)).report().predictions()


def facility_outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week-ahead outage percentage for each held-out facility-day."""
    return (
        backtest_forecast(read_model(spark, data_dir).facility_view())
        .report()
        .predictions()
    )


def outage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining outage duration in days for each held-out outage day."""
    return backtest_duration(read_outages(spark, data_dir)).report().predictions()


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and baseline errors on held-out data for each of the three forecasts."""
    model = read_model(spark, data_dir)
    unit_errors_df = (
        backtest_next_day(model.outages)
        .errors()
        .union(backtest_duration(model.outages).errors())
    )
    return unit_errors_df.union(backtest_forecast(model.facility_view()).errors())


def unit_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unit to one of four clusters by its monthly outage profile, and log the centroids."""
    clustering = cluster_units(read_outages(spark, data_dir))
    for cluster_no, centroid_rows in groupby(
        sorted(clustering.centres.collect()), lambda row: row.cluster_no
    ):
        log_result(
            f"Cluster {cluster_no}, January to December: {[round(row.mean_percent, 2) for row in centroid_rows]}"
        )
    return clustering.units


def unit_profile_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit cluster centroids: the mean outage percentage per cluster and calendar month."""
    return cluster_units(read_outages(spark, data_dir)).centres


def suspect_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range readings that are likely reporting errors, ranked for review with a reason for each."""
    return score_suspects(read_outages(spark, data_dir))
