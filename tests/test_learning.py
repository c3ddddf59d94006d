"""Tests for the ML models: example generation, holdout error against independent baselines, and look-ahead leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, make_df, collect_sorted_rows, run_sql
from wattledger import Model, read_model
from wattledger.learning import profiles as unit_profiles
from wattledger.learning.duration import backtest_duration
from wattledger.learning.forecast import backtest_forecast
from wattledger.learning.next_day import backtest_next_day
from wattledger.learning.profiles import cluster_units
from wattledger.learning.suspects import score_suspects
from wattledger.plans import learning, views_sql
from wattledger.schemas import OUTAGE_SCHEMA
from wattledger.sources.dataset import read_outages

SPLIT_DATE = pd.Timestamp("2024-07-01")
ALLOWED_RATIO = 1.05


def join_lagged_rows(pdf: pd.DataFrame, key: str, lag_days: int) -> pd.DataFrame:
    lagged_pdf = pdf[[key]].assign(
        period_date=pdf.period_date + pd.Timedelta(days=lag_days),
        earlier=pdf.percent_outage,
    )
    return pdf.merge(lagged_pdf, on=[key, "period_date"])


def join_predictions(backtest, holdout_pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    predictions_pdf = (
        backtest.predictions().toPandas().astype({"period_date": "datetime64[ns]"})
    )
    joined_pdf = holdout_pdf.merge(
        predictions_pdf, on=[key, "period_date"], validate="1:1"
    )
    assert len(joined_pdf) == len(holdout_pdf) == len(predictions_pdf) > 0
    return joined_pdf


def assert_errors(backtest, model_error: float, baseline_error: float) -> None:
    assert model_error <= ALLOWED_RATIO * baseline_error
    assert backtest.errors().first()[-2:] == pytest.approx(
        (model_error, baseline_error)
    )


def make_unit_series(
    generator_id: str, percents, start_date: date = date(2024, 1, 1)
) -> list[tuple]:
    return [
        (start_date + timedelta(days=n), generator_id, 100.0, percent, percent)
        for n, percent in enumerate(percents)
    ]


def test_next_day_brier_score_against_baseline(spark, data_dir, outages):
    examples_pdf = (
        join_lagged_rows(outages, "generator_id", 1)
        .eval("label = percent_outage > 0")
        .eval("before = earlier > 0")
    )
    outage_rates = (
        examples_pdf[examples_pdf.period_date < SPLIT_DATE]
        .groupby("before")
        .label.mean()
    )
    backtest = backtest_next_day(read_outages(spark, data_dir))
    scored_pdf = join_predictions(
        backtest, examples_pdf[examples_pdf.period_date >= SPLIT_DATE], "generator_id"
    )
    assert (
        scored_pdf.in_outage.equals(scored_pdf.label)
        and scored_pdf.probability.between(0, 1).all()
    )
    predictions = (scored_pdf.probability, scored_pdf.before.map(outage_rates))
    assert_errors(
        backtest,
        *(((predicted - scored_pdf.label) ** 2).mean() for predicted in predictions)
    )


def test_week_ahead_forecast_rmse_against_baseline(spark, data_dir):
    daily_pdf = (
        run_sql(data_dir, views_sql.FACILITY_VIEW)
        .to_pandas()
        .astype({"period_date": "datetime64[ns]"})
    )
    examples_pdf = join_lagged_rows(daily_pdf, "facility_id", 7)
    train_pdf = examples_pdf[examples_pdf.period_date < SPLIT_DATE]
    linear_baseline = np.poly1d(
        np.polyfit(train_pdf.earlier, train_pdf.percent_outage, 1)
    )
    backtest = backtest_forecast(read_model(spark, data_dir).facility_view())
    scored_pdf = join_predictions(
        backtest, examples_pdf[examples_pdf.period_date >= "2024-07-08"], "facility_id"
    )
    assert (
        np.allclose(scored_pdf.actual_percent, scored_pdf.percent_outage)
        and np.isfinite(scored_pdf.forecast_percent).all()
    )
    residuals = (
        predicted - scored_pdf.percent_outage
        for predicted in (
            scored_pdf.forecast_percent,
            linear_baseline(scored_pdf.earlier),
        )
    )
    assert_errors(backtest, *(np.sqrt((residual**2).mean()) for residual in residuals))


def test_remaining_days_mae_against_baseline(spark, data_dir, outages):
    percent_by_unit_day = dict(
        zip(zip(outages.generator_id, outages.day), outages.percent_outage)
    )

    def count_remaining_days(generator_id: str, day: int) -> float:
        end_day = day
        while percent_by_unit_day.get((generator_id, end_day), 0) > 0:
            end_day += 1
        return (
            end_day - day if (generator_id, end_day) in percent_by_unit_day else np.nan
        )

    examples_pdf = outages.assign(
        left=list(map(count_remaining_days, outages.generator_id, outages.day))
    ).query("left > 0")
    examples_pdf = examples_pdf.eval("down = percent_outage >= 100")
    train_pdf = examples_pdf[
        examples_pdf.period_date + pd.to_timedelta(examples_pdf.left, "D") < SPLIT_DATE
    ]
    medians = train_pdf.groupby("down").left.quantile(0.5, interpolation="lower")
    backtest = backtest_duration(read_outages(spark, data_dir))
    scored_pdf = join_predictions(
        backtest, examples_pdf[examples_pdf.period_date >= SPLIT_DATE], "generator_id"
    )
    assert (scored_pdf.remaining_days == scored_pdf.left).all() and (
        scored_pdf.predicted_days >= 1
    ).all()
    predictions = (scored_pdf.predicted_days, scored_pdf.down.map(medians))
    assert_errors(
        backtest,
        *((predicted - scored_pdf.left).abs().mean() for predicted in predictions)
    )


@pytest.mark.parametrize(
    ("backtest", "days_unaffected"),
    [
        (lambda model: backtest_next_day(model.outages), 1),
        (lambda model: backtest_forecast(model.facility_view()), 7),
        (lambda model: backtest_duration(model.outages), 0),
    ],
    ids=["next day", "week ahead", "duration"],
)
def test_predictions_do_not_use_future_data(
    spark, awkward_dir, backtest, days_unaffected
):
    model = read_model(spark, awkward_dir)
    cutoff_date = date(2024, 8, 1)
    is_before_cutoff = F.col("period_date") < cutoff_date
    zeroed_columns = {
        name: F.when(is_before_cutoff, F.col(name)).otherwise(0)
        for name in ("outage_mw", "percent_outage")
    }

    def collect_predictions(outages_df) -> dict:
        result = backtest(Model(model.facilities, model.generators, outages_df))
        rows = result.examples.where(
            F.col("period_date") < cutoff_date + timedelta(days=days_unaffected)
        ).collect()
        return {row[:2]: row[result.predicted] for row in rows}

    original = collect_predictions(model.outages)
    modified = collect_predictions(model.outages.withColumns(zeroed_columns))
    assert original and {key: modified[key] for key in original} == pytest.approx(
        original, abs=1e-9
    )


def test_models_fall_back_to_baselines_without_training_examples(spark):
    outages_df = make_df(
        spark,
        OUTAGE_SCHEMA,
        make_unit_series("1_1", [30, 30, 0, 0, 0, 0, 0, 0], date(2024, 8, 1)),
    )
    assert set(
        collect_sorted_rows(backtest_next_day(outages_df).examples, "probability")
    ) == {(0.5,)}
    assert collect_sorted_rows(
        backtest_duration(outages_df).examples, "remaining_days", "predicted_days"
    ) == [(1, 1), (2, 1)]
    facility_days_df = outages_df.withColumnRenamed("generator_id", "facility_id")
    assert collect_sorted_rows(
        backtest_forecast(facility_days_df).examples, "forecast_percent"
    ) == [(30,)]


@pytest.mark.parametrize(
    "percents", [[0.0] * 200, [0.1] * 200, [0, 0, 0, 50, 0, 100, 0] * 30]
)
def test_forecast_handles_degenerate_training_data(spark, percents):
    facility_days_df = make_df(
        spark, OUTAGE_SCHEMA, make_unit_series("1", percents)
    ).withColumnRenamed("generator_id", "facility_id")
    assert backtest_forecast(
        facility_days_df
    ).errors().first().model_error == pytest.approx(0, abs=1e-9)


def test_forecasts_are_stable_under_floating_point_noise(spark, awkward_dir):
    facility_days_df = read_model(spark, awkward_dir).facility_view()
    noisy_df = facility_days_df.withColumn(
        "percent_outage",
        F.col("percent_outage") * (1 + F.hash("period_date") % 3 * 1e-15),
    )
    assert_same_table(
        *(
            backtest_forecast(df).predictions().toArrow()
            for df in (noisy_df, facility_days_df)
        )
    )


def test_scorecard_covers_all_three_models(spark, awkward_dir):
    scores = learning.forecast_scorecard(spark, awkward_dir).collect()
    assert sorted(row.model_name for row in scores) == [
        "facility_forecast",
        "next_day_outage",
        "outage_duration",
    ]


def test_centroids_converge_to_cluster_means(spark, data_dir, outages):
    means = outages.groupby("generator_id").percent_outage.mean()
    profiles_pdf = outages.pivot_table(
        "percent_outage", "generator_id", outages.period_date.dt.month
    )
    profiles_pdf = profiles_pdf.reindex(columns=range(1, 13)).apply(
        lambda month: month.fillna(means)
    )

    clustering = cluster_units(read_outages(spark, data_dir))
    units_pdf = clustering.units.toPandas().set_index("generator_id").sort_index()
    centroids_pdf = profiles_pdf.groupby(units_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3] and np.allclose(
        units_pdf.mean_percent, means
    )
    assert np.allclose(
        units_pdf.distance, distances[np.arange(len(units_pdf)), units_pdf.cluster_no]
    )
    assert (units_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert np.allclose(
        [row[-1] for row in collect_sorted_rows(clustering.centres)],
        centroids_pdf.to_numpy().ravel(),
    )


def test_identical_profiles_share_a_cluster_and_reduce_cluster_count(spark):
    rows = (
        make_unit_series("a", [0.1, 0.2, 0.3])
        + make_unit_series("b", [0.3, 0.2, 0.1])
        + make_unit_series("c", [50])
    )
    clusters = dict(
        collect_sorted_rows(
            cluster_units(make_df(spark, OUTAGE_SCHEMA, rows)).units,
            "generator_id",
            "cluster_no",
        )
    )
    assert clusters["a"] == clusters["b"] and sorted(set(clusters.values())) == [0, 1]


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    add_seeds = unit_profiles._add_seeds

    def seed_with_distant_centroids(profiles, fits, wanted):
        distant_centroids = F.lit([[1000.0 * n] * 12 for n in range(wanted)])
        return (
            add_seeds(profiles, fits, wanted)
            if fits.first().centres
            else fits.withColumn("centres", distant_centroids)
        )

    monkeypatch.setattr(unit_profiles, "_add_seeds", seed_with_distant_centroids)
    rows = [
        row
        for percent in (0, 1, 30, 60, 90)
        for row in make_unit_series(str(percent), [percent])
    ]
    clusters = dict(
        collect_sorted_rows(
            cluster_units(make_df(spark, OUTAGE_SCHEMA, rows)).units,
            "generator_id",
            "cluster_no",
        )
    )
    assert sorted(set(clusters.values())) == [0, 1, 2, 3]


def test_injected_anomalies_rank_above_recurring_outages(spark):
    # Synthetic anomalies: an isolated one-day outage, a misplaced decimal point and a stale percentage.
    steady_rows = make_unit_series("steady", [0] * 400)
    flaky_rows = make_unit_series("flaky", [0, 0, 0, 100] * 100)
    planned_rows = make_unit_series(
        "planned", [0] * 100 + [5, 10] + [100] * 40 + [60, 20] + [0] * 100
    )
    anomalies = {
        50: ((100.0, 100.0, 100.0), "one_day_outage_jump"),
        150: ((1000.0, 0.0, 0.0), "unusual_capacity"),
        250: ((100.0, 0.0, 40.0), "percent_contradicts_megawatts"),
    }
    for day, (measures, _) in anomalies.items():
        steady_rows[day] = (*steady_rows[day][:2], *measures)
    steady_rows[300] = (*steady_rows[300][:2], 100.0, -5.0, -5.0)

    scores_df = score_suspects(
        make_df(spark, OUTAGE_SCHEMA, steady_rows + flaky_rows + planned_rows)
    )
    ranked = collect_sorted_rows(
        scores_df, "rank_no", "generator_id", "period_date", "reason"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, len(ranked) + 1))
    assert {row[1:] for row in ranked[:3]} == {
        ("steady", steady_rows[day][0], reason)
        for day, (_, reason) in anomalies.items()
    }
    assert {generator_id for _, generator_id, *_ in ranked[3:]} == {"flaky"}


def test_detects_anomalies_at_series_boundaries_next_to_gaps_and_on_consecutive_days(
    spark,
):
    # The 10x capacities are synthetic anomalies. The permanent change on day 300 is a valid capacity rerating.
    rows = [
        (*row[:2], 100.0 if n < 300 else 120.0, 0.0, 0.0)
        for n, row in enumerate(make_unit_series("unit", [0] * 400))
    ]
    anomaly_days = [0, 100, 200, 201, 399]
    for day in anomaly_days:
        rows[day] = (*rows[day][:2], 1000.0, 0.0, 0.0)
    scores_df = score_suspects(make_df(spark, OUTAGE_SCHEMA, rows[:101] + rows[130:]))
    assert collect_sorted_rows(scores_df, "period_date", "reason") == [
        (rows[day][0], "unusual_capacity") for day in anomaly_days
    ]
