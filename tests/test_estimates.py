"""Tests for iterative and approximate reports against brute-force pandas and NumPy references."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from wattledger.plans import analytics
from wattledger.plans.common_sql import IS_VALID


def test_state_outlook_matches_transition_matrix_power(spark, data_dir, outages):
    result = (
        analytics.outage_state_outlook(spark, data_dir)
        .toPandas()
        .set_index("generator_id")
    )
    assert len(result) == outages.generator_id.nunique()
    for generator_id, series in outages.groupby("generator_id"):
        states = np.select(
            [series.percent_outage >= 100, series.percent_outage > 0], [2, 1], 0
        )
        is_consecutive = np.diff(series.day) == 1
        transition_counts = np.ones((3, 3))
        np.add.at(
            transition_counts,
            (states[:-1][is_consecutive], states[1:][is_consecutive]),
            1,
        )
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        daily_probs = np.array(
            [
                np.linalg.matrix_power(transition_matrix, n)[states[-1]]
                for n in range(1, 31)
            ]
        )
        last_date, *estimates = result.loc[generator_id]
        assert last_date == series.period_date.max().date()
        assert estimates == pytest.approx(
            [*daily_probs[-1], daily_probs[:, 2].sum()], abs=1e-12
        )


def test_adjusted_rates_match_ten_iterations_of_alternating_means(
    spark, data_dir, outages
):
    pdf = outages.assign(effect=0.0)
    for _ in range(10):
        pdf["level"] = (
            (pdf.percent_outage - pdf.effect)
            .groupby(pdf.generator_id)
            .transform("mean")
        )
        pdf["effect"] = (
            (pdf.percent_outage - pdf.level).groupby(pdf.day).transform("mean")
        )
    expected = pdf.groupby("generator_id").agg(
        readings=("day", "size"),
        mean_percent=("percent_outage", "mean"),
        adjusted_percent=("level", "first"),
    )
    result = (
        analytics.season_adjusted_rates(spark, data_dir)
        .toPandas()
        .set_index("generator_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(result, expected, rtol=1e-11, atol=1e-10)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_units_in_outage_are_within_five_percent(spark, data_dir, outages):
    in_outage = outages[outages.percent_outage > 0]
    months = in_outage.period_date.dt.to_period("M")
    result = analytics.approx_units_in_outage(spark, data_dir).collect()
    assert len(result) == months.nunique()
    for row in result:
        month = pd.Period(row.month_start, "M")
        year_to_date = in_outage[(months <= month) & (months.dt.year == month.year)]
        assert row.outage_readings == (months == month).sum()
        assert row.month_units == approx_count(
            in_outage[months == month].generator_id.nunique()
        )
        assert row.year_to_date_units == approx_count(
            year_to_date.generator_id.nunique()
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, outages
):
    in_outage = outages[outages.outage_mw > 0]
    months = in_outage.period_date.dt.to_period("M")
    result = analytics.approx_outage_quantiles(spark, data_dir).collect()
    assert len(result) == months.nunique()
    for month_start, num_readings, *estimates in result:
        values = np.sort(in_outage[months == pd.Period(month_start, "M")].outage_mw)
        assert num_readings == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * num_readings).min() <= 0.01 * num_readings + 1
            )


def test_raw_growth_is_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT feed_id, count(*) AS valid_rows, count(DISTINCT (period, facility, generator)) AS keys
        FROM landed_rows WHERE {IS_VALID} GROUP BY 1 ORDER BY 1""",
    )
    expected = [
        (row["feed_id"], row["valid_rows"], approx_count(row["keys"]))
        for row in exact_counts.to_pylist()
    ]
    assert (
        sorted(map(tuple, analytics.approx_raw_growth(spark, data_dir).collect()))
        == expected
    )
