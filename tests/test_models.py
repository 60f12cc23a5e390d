"""Tests for model accuracy on held-out data and for temporal data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.models import cases, queries
from funnelworks.models.clusters import (
    ACTIVITIES,
    fit_centroids,
    count_visitor_activity,
)
from funnelworks.models.forecast import forecast_series
from funnelworks.models.risk import RiskModel
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
    collect_sorted_rows,
    run_duckdb,
)
from tests.support.rows import AS_OF, at, device, event, make_df, meeting, trial, user
from tests.support.stages import collect_stage_metrics


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("size", ["small", "medium"])
@pytest.mark.parametrize(
    ("model", "least_area", "most_bias"),
    [(queries.no_show_model, 0.63, 0.06), (queries.trial_cancel_model, 0.57, 0.08)],
    ids=["no-shows", "cancellations"],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, request, size, model, least_area, most_bias
):
    scored = (
        model(spark, request.getfixturevalue(size))
        .toDF("id", "outcome", "risk")
        .toPandas()
    )
    assert scored.id.is_unique and scored.risk.between(0, 1).all()
    labelled = scored.dropna().astype({"outcome": bool})
    assert len(labelled) >= 500
    assert area_under_curve(labelled.outcome, labelled.risk) >= least_area
    assert abs(labelled.risk.mean() - labelled.outcome.mean()) <= most_bias


def test_saved_model_scores_new_bookings_without_retraining(
    spark, tiny, tables, tmp_path
):
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        RiskModel(spark, model_path).score(spark.range(1))
    queries.no_show_model(spark, tiny, store=model_path)
    data_dir = tables(
        meetings=[meeting(None, created_at="2027-01-04", starts_at=AS_OF)]
    )
    prediction = collect_single_row(
        queries.no_show_model(spark, data_dir, store=model_path)
    )
    assert RiskModel(spark, model_path).version == 1
    assert prediction["no_show"] is None and 0 < prediction["risk"] < 0.5


def test_no_show_features_use_only_data_available_at_booking_time(spark):
    def get_features(no_show_at: str | None, *other_meetings: dict) -> dict:
        meetings_df = make_df(
            spark,
            "meetings",
            [meeting(1, id=1, user_no_show_at=no_show_at), *other_meetings],
        )
        booking_df = cases.build_no_show_dataset(meetings_df, DEFAULT_LAUNCH).where(
            "meeting_id = 1"
        )
        return collect_single_row(booking_df.select(*cases.NO_SHOW_FEATURES))

    prior_meeting = meeting(1, created_at="2026-07-25")
    baseline = get_features(None, prior_meeting)
    assert (baseline["has_booked"], baseline["has_missed"]) == (1, 0)
    assert (
        get_features(None, prior_meeting | {"user_no_show_at": "2026-07-30"})[
            "has_missed"
        ]
        == 1
    )
    assert get_features("2026-07-30", prior_meeting) == baseline
    late_no_show = prior_meeting | {"user_no_show_at": "2026-08-03 10:00"}
    assert (
        get_features(
            "2026-08-05 10:15", late_no_show, meeting(1, created_at="2026-09-01")
        )
        == baseline
    )


def test_cancellation_features_use_only_first_three_days_of_trial(spark):
    outside_window = {"created_at": "2026-08-05 10:00"}
    within_window = {"created_at": "2026-08-05 09:59"}
    features_df = cases.build_cancellation_dataset(
        make_df(
            spark,
            "subscriptions",
            [trial(n, id=n, active=n == 1) for n in (1, 2, 3, 99)],
        ),
        make_df(spark, "users", map(user, (1, 2, 3))),
        make_df(
            spark,
            "meetings",
            [meeting(2, **outside_window), meeting(3, **within_window)],
        ),
        make_df(
            spark,
            "device_tokens",
            [device(2, **outside_window), device(3, **within_window)],
        ),
        DEFAULT_LAUNCH,
    )
    no_activity, late_activity, early_activity = (
        row[1:] for row in collect_sorted_rows(features_df.drop("outcome"))
    )
    assert no_activity == late_activity != early_activity


def test_two_week_signup_forecast_error_is_within_tolerance(spark, medium):
    forecast = queries.signup_forecast(spark, medium).toPandas()
    assert (forecast.groupby("segment").size() == 14).all() and (
        forecast.forecast >= 0
    ).all()
    daily = forecast.groupby("day")[["actual", "forecast"]].sum()
    assert daily.actual.sum() >= 1000
    assert (daily.actual - daily.forecast).abs().sum() <= 0.16 * daily.actual.sum()


def test_holdout_signups_do_not_leak_into_forecast(spark, tables):
    history = [
        user(n, created_at=at("2026-12-21 23:59") - timedelta(days=n))
        for n in range(20)
    ]
    holdout = [
        user(50, created_at="2026-12-22"),
        user(51, created_at="2026-12-22", segment="new"),
    ]
    baseline_df = queries.signup_forecast(spark, tables(users=history))
    with_holdout_df = queries.signup_forecast(spark, tables(users=history + holdout))
    assert_rows_equal(
        with_holdout_df.drop("actual"), collect_sorted_rows(baseline_df.drop("actual"))
    )
    assert collect_by_key(with_holdout_df.where("actual > 0"), "segment", "actual") == {
        "north": 1
    }


def test_forecast_captures_trend_and_seasonality_despite_outlier():
    days = np.arange(154)
    expected = 200 * 1.005**days * np.where(days % 7 >= 5, 0.5, 1.0)
    observed = np.where(days == 135, 10 * expected, expected)[:140]
    assert forecast_series(observed, 14) == pytest.approx(expected[140:], rel=0.03)


@pytest.mark.parametrize(
    "counts", [[0.0] * 9, [3.0], [0.0] * 150 + [1e6], [1e6] + [0.0] * 150]
)
def test_forecast_is_finite_for_degenerate_series(counts):
    forecast = forecast_series(np.array(counts), 14)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()


@pytest.mark.parametrize("size", ["tiny", "small", "medium", "awkward"])
def test_clusters_explain_at_least_half_of_variance(spark, request, size):
    data_dir = request.getfixturevalue(size)
    feature_sql = ", ".join(
        f"ln(1 + count(DISTINCT event_id) FILTER (event_name IN {list(event_names)})) AS {activity}"
        for activity, event_names in ACTIVITIES.items()
    )
    query = f"""SELECT visitor_id, count(DISTINCT event_id) AS events, {feature_sql}
                    FROM product_events WHERE visitor_id IS NOT NULL GROUP BY visitor_id"""
    reference = run_duckdb(data_dir, query).to_pandas()
    assignments = queries.visitor_behaviour_clusters(spark, data_dir).toPandas()
    visitors = reference.merge(assignments, on=["visitor_id", "events"])
    assert len(visitors) == len(reference) == len(assignments)
    assert set(visitors.cluster) == set(range(6))
    assert visitors.groupby(list(ACTIVITIES)).cluster.nunique().max() == 1

    features = visitors[list(ACTIVITIES)]
    squared_errors = (
        features - features.groupby(visitors.cluster).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tables):
    data_dir = tables(
        product_events=[event(visitor_id, None, None) for visitor_id in (1, 2, None)]
    )
    assert_rows_equal(
        queries.visitor_behaviour_clusters(spark, data_dir), [(1, 1, 0), (2, 1, 0)]
    )


def test_outlier_profiles_get_separate_centroids(spark, caplog):
    count_exprs = [
        f"IF(id < 4000, 100 + id % 2000 DIV {8**n} % 8, 100)" for n in range(4)
    ]
    count_exprs += [f"IF(id = {4000 + n}, 1e15, 0)" for n in range(3)]
    activity_df = spark.range(4003).selectExpr(*count_exprs).toDF(*ACTIVITIES)
    centroids = np.array(fit_centroids(activity_df, clusters=4, max_passes=1))
    assert (centroids[:, 4:] > 30).sum(axis=0).tolist() == [1, 1, 1]
    assert "still moved" in caplog.text


def test_count_visitor_activity_bounds_shuffle_records_per_task_under_skew(spark):
    id_exprs = "IF(id = 2000000, 2L, 1L) AS visitor_id", "id % 5000000 AS event_id"
    events_df = spark.range(6_000_000, numPartitions=2).selectExpr(
        *id_exprs, "'help page view' AS event_name"
    )
    activity_df = count_visitor_activity(events_df)
    expected = [
        (visitor_id, n, 0, 0, 0, 0, 0, 0, n)
        for visitor_id, n in [(1, 4_999_999), (2, 1)]
    ]
    stages = collect_stage_metrics(
        spark, lambda: assert_rows_equal(activity_df, expected)
    )
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 500_000
    )
