"""Tests for point-in-time reports built from the billing change log."""

from funnelworks.plans import queries
from tests.support.comparing import assert_rows_equal
from tests.support.rows import change, delivery, device, meeting, profile, trial, user


def test_conversion_uses_latest_state_as_of_each_checkpoint(spark, tables):
    source_dir = tables(
        users=[user(1), user(2, user_type="staff")],
        subscriptions=[
            trial(1, id=1, trial_end_at="2026-11-01 10:00"),
            trial(1, id=2, trial_end_at="2026-12-06 06:00"),
            trial(1, id=3, trial_end_at=None, created_at="2026-12-31"),
            trial(2, id=4),
        ],
        subscription_changes=[
            change(1, True, "2026-11-01 10:00"),
            change(1, False, "2026-11-01 10:00"),
            change(1, None, "2026-11-20"),
            change(1, True, "2026-12-01 10:00:01"),
            change(3, False, None),
        ],
    )
    result_df = queries.trial_paid_conversion(spark, source_dir).drop(
        "landing_source", "cohort_month"
    )
    expected_trials = [
        ("trial", 0, 2, 1, 0.5),
        ("trial", 30, 1, 0, 0),
        ("trial", 60, 1, 1, 1),
    ]
    assert_rows_equal(result_df, [*expected_trials, ("paid", 0, 1, 1, 1)])


def test_recovery_effect_uses_point_in_time_audiences_and_two_week_window(
    spark, tables
):
    """All trials start on a Sunday, so the first cutoff is on 3 August at 06:00."""
    before_cutoff = {"created_at": "2026-08-02 11:00", "starts_at": "2026-08-02 12:00"}
    source_dir = tables(
        users=map(user, range(1, 6)),
        subscriptions=[trial(n, id=n, active=False) for n in range(1, 6)],
        subscription_changes=[
            change(3, False, "2026-08-03 06:00"),
            change(4, False, "2026-08-03"),
        ],
        meetings=[
            meeting(1, state="canceled", created_at="2026-08-17 05:59"),
            meeting(2, created_at="2026-08-17 06:00", user_no_show_at="2026-08-20"),
            meeting(5, **before_cutoff),
        ],
        health_profiles=[profile(5, "qualified")],
        device_tokens=[device(5, created_at="2026-08-03 06:00")],
        campaign_deliveries=[
            delivery(428, "PERSON1@mail.example", "2026-07-27 06:00"),
            delivery(428, 2, "2026-08-03 06:00"),
            delivery(405, 3, "2026-08-02"),
            delivery(415, 5, "2026-08-02"),
        ],
    )
    assert_rows_equal(
        queries.campaign_recovery_effect(spark, source_dir),
        [
            ("booking", 1, 2, 1, 0, 1.0),
            ("no_show", 0, 1, 0, 0, None),
            ("reschedule", 0, 1, 0, 0, None),
            ("app_install", 1, 0, 1, 0, None),
        ],
    )
