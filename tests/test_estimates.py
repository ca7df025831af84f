"""Test approximate queries against exact results, and models against brute force or holdouts."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, hll_sketch_estimate

from spanwise.jobs.sessions import sketch_logins
from spanwise.models.forecast import forecast_daily
from spanwise.models.gap_mixture import Mixture, fit_gap_mixture
from spanwise.models.lapse import predict_lapse
from spanwise.plans import predictions, predictions_sql, sessions, sessions_sql
from spanwise.plans.calendar import HOLDOUT_PERIOD, LAPSE_CUTOFF
from spanwise.sources import schemas
from spanwise.sources.tables import load, create_local_dataframe
from tests.support import assert_rows, assert_same_table, at, day, rows


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide sample tables with default plans, or edge-case tables with large-table plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_tolerance(spark, tables):
    estimated = (
        sessions.approx_active_users(spark, tables.path)
        .toArrow()
        .sort_by("activity_date")
    )
    exact = tables.sql(sessions_sql.EXACT_ACTIVE_USERS).sort_by("activity_date")
    assert estimated["activity_date"].equals(exact["activity_date"])
    for name in ("users_30day", "users_ytd"):
        actual = estimated[name].to_numpy()
        expected = exact[name].to_numpy()
        assert np.all(
            np.abs(actual - expected)
            <= np.where(expected > 0, np.maximum(0.05 * expected, 2), 0)
        )


def test_sketches_handle_late_and_duplicate_logins(spark, output):
    for user_ids in ([1, 2], [2, 3], [1, 2]):
        logins = [(user_id, at("2024-05-01 10:00")) for user_id in user_ids]
        sketches_df = sketch_logins(
            spark, create_local_dataframe(spark, logins, schemas.LOGIN_EVENTS), output
        )
    assert_rows(
        sketches_df.select("day", hll_sketch_estimate("sketch")),
        [(day("2024-05-01"), 3)],
    )


def test_duration_percentile_rank_error_is_within_half_a_percent(spark, tables):
    durations = (
        tables.sql(sessions_sql.SESSION_DURATIONS).to_pandas().groupby("yearmonth")
    )
    quantile_rows = rows(sessions.approx_session_duration_quantiles(spark, tables.path))
    expected_keys = [(month, pct) for month in durations.groups for pct in (50, 90, 99)]
    assert sorted(row[:2] for row in quantile_rows) == expected_keys
    for month, pct, count, estimate in quantile_rows:
        exact = durations.get_group(month)["duration_minutes"]
        assert count == len(exact)
        assert (exact < estimate).mean() <= pct / 100 + 0.005
        assert (exact <= estimate).mean() >= pct / 100 - 0.005


def test_heavy_users_are_exact(spark, tables):
    expected = tables.sql(sessions_sql.EXACT_HEAVY_USERS)
    assert_same_table(sessions.approx_heavy_users(spark, tables.path), expected)


def compute_weighted_densities(x, weights, means, variances):
    squared_z_scores = (np.asarray(x)[:, None] - means) ** 2 / variances
    return weights * np.exp(-squared_z_scores / 2) / np.sqrt(2 * np.pi * variances)


def fit_reference_gmm(x):
    weights = np.array([0.5, 0.5])
    means = np.array([0.5, 3.5])
    variances = np.ones(2)
    for _ in range(20):
        responsibilities = compute_weighted_densities(x, weights, means, variances)
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = x @ responsibilities / responsibilities.sum(axis=0)
        variances = np.maximum(
            np.average((x[:, None] - means) ** 2, 0, responsibilities), 0.0001
        )
    return weights, means, variances


def scan_for_threshold(weights, means, variances):
    minutes = np.arange(1, math.ceil(10 ** max(means)) + 1)
    x = np.log10(minutes)
    first_density, second_density = compute_weighted_densities(
        x, weights, means, variances
    ).T
    return next(
        iter(
            minutes[
                (min(means) <= x)
                & (x <= max(means))
                & (second_density >= first_density)
            ]
        ),
        None,
    )


def test_binned_mixture_matches_unbinned_fit(spark, tables):
    x = tables.sql(predictions_sql.LOG_LOGIN_GAPS)["x"].to_numpy()
    weights, means, variances = fit_reference_gmm(x)
    fitted = sorted(rows(predictions.fit_login_gap_mixture(spark, tables.path)))
    expected = np.column_stack([[1, 2], weights, means, np.sqrt(variances)])
    np.testing.assert_allclose([row[:4] for row in fitted], expected, rtol=1e-11)
    assert {row[4:] for row in fitted} == {
        (len(x), scan_for_threshold(weights, means, variances))
    }


def test_mixture_threshold_matches_linear_scan():
    rng = np.random.default_rng(3)
    for _ in range(500):
        weight = rng.uniform(0.01, 0.99)
        params = (
            np.array([weight, 1 - weight]),
            rng.uniform(-1, 4, 2),
            rng.uniform(0.05, 2, 2),
        )
        assert Mixture(*params).threshold() == scan_for_threshold(*params)


def test_mixture_is_empty_without_login_gaps(spark):
    logins_df = create_local_dataframe(
        spark, [(1, at("2024-01-01 00:00"))] * 2, schemas.LOGIN_EVENTS
    )
    assert_rows(fit_gap_mixture(logins_df, ["user_id"], "logged_in_at"), [])


def test_forecast_covers_holdout_period(spark, tables):
    forecast_df = predictions.forecast_region_revenue(spark, tables.path)
    assert_same_table(
        forecast_df.drop("forecast_usd"), tables.sql(predictions_sql.HELD_OUT_REVENUE)
    )
    assert all(
        math.isfinite(value) for (value,) in rows(forecast_df.select("forecast_usd"))
    )


def test_forecast_outperforms_median_baseline(spark, sample):
    forecast_pdf = (
        predictions.forecast_region_revenue(spark, sample.path)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    errors = forecast_pdf[["forecast_usd", "baseline_usd"]].sub(
        forecast_pdf["actual_usd"].astype(float), axis=0
    )
    assert (
        errors["forecast_usd"].abs().mean() <= 0.9 * errors["baseline_usd"].abs().mean()
    )


def test_forecast_ignores_outliers_and_holdout_data(spark):
    def get_typical_revenue(date):
        return 50.0 if date.weekday() >= 5 else 100.0

    dates = [HOLDOUT_PERIOD.last - timedelta(offset) for offset in range(210)]
    outlier_dates = {
        HOLDOUT_PERIOD.first - timedelta(3),
        HOLDOUT_PERIOD.first,
        HOLDOUT_PERIOD.last,
    }
    series = [
        ("shop", date, 1e8 if date in outlier_dates else get_typical_revenue(date))
        for date in dates
    ]
    daily_df = create_local_dataframe(
        spark, series, "shop string, day date, takings double"
    )
    forecast, train_only_forecast = (
        sorted(rows(forecast_daily(df, ["shop"], "day", "takings", HOLDOUT_PERIOD)))
        for df in (daily_df, daily_df.where(col("day") < HOLDOUT_PERIOD.first))
    )
    assert forecast == train_only_forecast
    assert [row[3] for row in forecast] == pytest.approx(
        [get_typical_revenue(row[1]) for row in forecast], 0.05
    )


def test_weekly_seasonality_is_learned_from_full_history(spark):
    # There is no Sunday data for the past year. Before that, Sundays had the highest revenue.
    train_dates = [HOLDOUT_PERIOD.first - timedelta(offset) for offset in range(1, 700)]
    revenue_rows = [
        (1, date, 30 if date.weekday() == 6 else 10)
        for offset, date in enumerate(train_dates)
        if date.weekday() != 6 or offset > 365
    ]
    daily_df = create_local_dataframe(
        spark, revenue_rows, "key int, day date, amount int"
    )
    forecast_df = forecast_daily(daily_df, ["key"], "day", "amount", HOLDOUT_PERIOD)
    sundays_df = forecast_df.where("weekday(day) = 6")
    assert [row.forecast for row in sundays_df.collect()] == pytest.approx(
        [30] * 4, abs=0.5
    )


def test_lapse_outcomes_are_exact_and_all_users_are_scored(spark, tables):
    scored_df = predictions.predict_login_lapse(spark, tables.path)
    assert_same_table(
        scored_df.drop("lapse_probability"), tables.sql(predictions_sql.LAPSE_OUTCOMES)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in rows(scored_df.select("lapse_probability"))
    )


def test_lapse_model_meets_minimum_auc_without_data_leakage(spark, sample):
    logins_df, polls_df = (
        load(spark, sample.path, name) for name in ("login_events", "profile_polls")
    )
    scored_rows = rows(predict_lapse(logins_df, polls_df, LAPSE_CUTOFF))
    lapsed_scores, retained_scores = (
        [row[3] for row in scored_rows if row[2] == label] for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(lapsed_scores, retained_scores)).mean() + 1
    ) / 2 >= 0.65

    pre_cutoff_scored_df = predict_lapse(
        logins_df.where(col("logged_in_at").cast("date") < LAPSE_CUTOFF),
        polls_df.where(col("polled_at").cast("date") < LAPSE_CUTOFF),
        LAPSE_CUTOFF,
    )
    assert_rows(
        pre_cutoff_scored_df.select("user_id", "lapse_probability"),
        [(row[0], row[3]) for row in scored_rows],
    )


def test_lapse_probability_is_half_without_training_data(spark):
    logins_df = create_local_dataframe(
        spark, [(1, datetime(2024, 9, 30, 12))], schemas.LOGIN_EVENTS
    )
    polls_df = create_local_dataframe(spark, [], schemas.PROFILE_POLLS)
    assert_rows(predict_lapse(logins_df, polls_df, LAPSE_CUTOFF), [(1, 1, True, 0.5)])
