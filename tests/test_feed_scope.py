"""Feed isolation tests: when two feeds share IDs, each report and model returns the union of its per-feed results."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, get_executed_plan, sample_dataset_path
from wattledger import Model, read_model
from wattledger.analytics import fleet, outlook, seasons, series, sketches
from wattledger.learning.duration import backtest_duration
from wattledger.learning.forecast import backtest_forecast
from wattledger.learning.next_day import backtest_next_day
from wattledger.learning.profiles import cluster_units
from wattledger.learning.suspects import score_suspects
from wattledger.operators.staging import stage

REPORTS = {
    "clusters": ("outages", lambda df: cluster_units(df, clusters=2).units),
    "adjusted_rates": ("outages", lambda df: seasons.adjusted_rates(df, passes=3)),
    "next_day": ("outages", lambda df: backtest_next_day(df).examples),
    "duration": ("outages", lambda df: backtest_duration(df).examples),
    "forecast": ("facility_view", lambda df: backtest_forecast(df).examples),
    **{
        report.__name__: ("outages", report)
        for report in (
            score_suspects,
            series.rolling_rate,
            series.episodes,
            series.gaps,
            series.capacity_ratings,
            series.measure_findings,
            outlook.state_outlook,
            sketches.units_in_outage,
            sketches.outage_quantiles,
        )
    },
    **{
        report.__name__: ("generator_view", report)
        for report in (
            fleet.daily_totals,
            fleet.monthly_report,
            fleet.worst_facilities,
            fleet.concurrent_spells,
        )
    },
}


@pytest.fixture(scope="module")
def tables(spark) -> dict:
    sample = read_model(spark, sample_dataset_path("sf0.001"))
    feed_id = F.explode(F.expr("array(1L, 2L)"))
    facilities_df, generators_df, outages_df = (
        df.withColumn("feed_id", feed_id)
        for df in (sample.facilities, sample.generators, sample.outages)
    )
    outages_df = outages_df.withColumn(
        "period_date", F.expr("date_add(period_date, int(feed_id * 40))")
    )
    model = Model(facilities_df, generators_df, outages_df, scope=("feed_id",))
    views = {
        "outages": outages_df,
        "generator_view": model.generator_view(),
        "facility_view": model.facility_view(),
    }
    return {name: stage(df, name) for name, df in views.items()}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_isolated_by_feed(tables, with_other_cases, name):
    def assert_feeds_isolated(name: str) -> None:
        table_name, report = REPORTS[name]
        per_feed_results = [
            report(tables[table_name].filter(F.col("feed_id") == feed_id)).toArrow()
            for feed_id in (1, 2)
        ]
        assert all(result.num_rows for result in per_feed_results)
        assert_same_table(
            report(tables[table_name]).toArrow(), pa.concat_tables(per_feed_results)
        )

    with_other_cases(assert_feeds_isolated)


def test_episodes_without_feed_id_use_single_shuffle(spark):
    episodes_df = series.episodes(
        read_model(spark, sample_dataset_path("sf0.001")).outages
    )
    assert (
        "feed_id" not in episodes_df.columns
        and get_executed_plan(episodes_df).count("Exchange") == 1
    )
