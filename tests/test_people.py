"""Tests for trial cohort, consult outcome and account funnel rules using hand-crafted users."""

from datetime import date, datetime

import pytest

from funnelworks import Launch
from funnelworks.plans import queries
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
)
from tests.support.rows import (
    AS_OF,
    JUST_BEFORE_LAUNCH,
    LAUNCH,
    email_address,
    at,
    day,
    device,
    make_df,
    meeting,
    prescription,
    profile,
    trial,
    user,
)

NO_SHOW_FIELDS = {"user_no_show_at": "2026-08-05 10:15"}


def test_cohort_members_are_assigned_to_first_matching_bucket(spark, tables):
    data_dir = tables(
        users=map(user, range(1, 8)),
        subscriptions=[
            *(trial(n, active=False) for n in (1, 2)),
            *map(trial, (3, 4, 5, 6)),
            trial(7, active=None),
        ],
        meetings=[
            meeting(email_address(1).upper()),
            meeting(2, starts_at=AS_OF),
            meeting(3, starts_at=AS_OF, **NO_SHOW_FIELDS),
            meeting(4, state="canceled", **NO_SHOW_FIELDS),
            meeting(5, state="canceled"),
            meeting(6, starts_at=None),
            meeting(f" {email_address(7)}"),
        ],
    )
    members_df = queries.trial_cohort_members(spark, data_dir)
    assert_rows_equal(
        members_df.select("user_id", "bucket", "stuck_reason"),
        [
            (1, "seen", None),
            (2, "gone", None),
            (3, "scheduled", None),
            (4, "stuck", "noshow"),
            (5, "stuck", "cancel"),
            (6, "stuck", "cancel"),
            (7, "stuck", "never"),
        ],
    )
    assert_rows_equal(
        queries.trial_cohort(spark, data_dir), [(7, 1, 1, 4, 1, 2, 1, 1, 1, 2)]
    )


def test_cohort_deduplicates_by_email_and_keeps_latest_valid_trial(spark, tables):
    shared_email = {"email": "family@mail.example"}
    created_later = {"created_at": "2026-09-01"}
    data_dir = tables(
        users=[
            user(1, **shared_email),
            user(2, email="Family@mail.example", segment="south"),
            user(3, **shared_email, user_type="staff", segment=None),
        ],
        subscriptions=[
            trial(1, id=10),
            trial(2, id=11),
            trial(1, id=12, trial_end_at=None, **created_later),
            trial(3, id=13, **created_later),
        ],
    )
    assert (
        collect_single_row(queries.trial_cohort_members(spark, data_dir))[
            "subscription_id"
        ]
        == 11
    )
    trials_by_segment = collect_by_key(
        queries.trial_cohort_by_segment(spark, data_dir), "segment", "trials"
    )
    assert trials_by_segment == {"north": 1, "south": 1, None: 0}


def test_cohort_filters_on_trial_date_and_funnel_on_signup_date(spark, tables):
    boundary_users = [
        user(1, created_at=JUST_BEFORE_LAUNCH),
        user(2, created_at=LAUNCH),
    ]
    data_dir = tables(
        users=[*boundary_users, user(3), user(4)],
        subscriptions=[
            trial(1, created_at=LAUNCH),
            trial(2, created_at=JUST_BEFORE_LAUNCH),
            *(
                trial(3, created_at=ts)
                for ts in ("2026-08-02", "2026-08-02 09:00", "2026-08-03")
            ),
            trial(4),
        ],
    )
    assert_rows_equal(
        queries.trial_definition_gap(spark, data_dir),
        [
            (email_address(1), 1, 0, 0),
            (email_address(2), 0, 1, 0),
            (email_address(3), 1, 1, 2),
        ],
    )


def test_backfill_tracks_daily_bucket_transitions(spark, tables):
    data_dir = tables(
        users=[user(1)],
        subscriptions=[
            trial(1, created_at="2026-08-01 06:00"),
            trial(1, created_at="2026-08-04 12:00", active=False),
        ],
        meetings=[
            meeting(1, created_at="2026-08-03 05:59", starts_at="2026-08-05 06:00")
        ],
    )
    history_df = queries.trial_cohort_backfill(spark, data_dir).drop("trials")
    week_df = (
        history_df.where("day <= '2026-08-06'")
        .unpivot("day", None, "bucket", "n")
        .where("n > 0")
    )
    buckets = [
        bucket for _, bucket in sorted(collect_by_key(week_df, "day", "bucket").items())
    ]
    assert buckets == ["stuck", "scheduled", "scheduled", "gone", "seen"]


def test_consult_outcomes_use_non_deleted_profiles_from_source_override(spark, tables):
    active_by_user = {1: True, 2: False, 3: None, 4: True, 5: True}
    data_dir = tables(
        users=map(user, [*active_by_user, 6]),
        subscriptions=[
            *(trial(n, active=active) for n, active in active_by_user.items()),
            trial(6),
        ],
        meetings=map(meeting, active_by_user),
    )
    profiles = [
        *(profile(n, "qualified") for n in (1, 2, 3, 6)),
        profile(1, "unqualified", deleted_at=LAUNCH),
        profile(1, None),
        profile(2, "unqualified"),
        profile(4, "Qualified"),
    ]
    profiles_df = make_df(spark, "health_profiles", profiles)
    outcomes = collect_single_row(
        queries.consult_outcomes(spark, data_dir, health_profiles=profiles_df)
    )
    assert {name: n for name, n in outcomes.items() if n} == {
        "reached": 5,
        "qualified": 1,
        "disqualified": 1,
        "sub_qual": 1,
        "sub_none": 2,
        "unsub_disq": 1,
    }


def test_funnel_stages_are_independent_and_ignore_duplicates(spark, tables):
    data_dir = tables(
        users=[
            user(1),
            user(2, email=email_address(1).upper(), segment="south"),
            user(3),
        ],
        subscriptions=[
            trial(1),
            trial(1),
            trial(1, active=False),
            trial(None),
            trial(99),
        ],
        meetings=[
            meeting(1),
            meeting(1),
            meeting(3, state=None, created_at=None),
            meeting(None),
        ],
        prescriptions=[prescription(2), prescription(2), prescription(3, None)],
        device_tokens=[device(3), device(3, token=None)],
    )
    assert_rows_equal(
        queries.account_funnel(spark, data_dir), [(3, 1, 1, 1, 2, 1, 1, 1)]
    )
    booked = collect_by_key(
        queries.account_funnel_subtotals(spark, data_dir), "level", "segment", "booked"
    )
    assert booked == {
        ("segment", "north"): 2,
        ("segment", "south"): 1,
        ("flow", None): 2,
        ("total", None): 2,
    }


def test_population_audit_reports_first_exclusion_reason(spark, tables):
    cases = [
        ({"email": None, "user_type": "staff"}, "no_email"),
        ({"email": "a@Test.example", "landing_source": None}, "test_account"),
        ({"landing_source": None, "user_type": None}, "other_flow"),
        ({"user_type": "Patient", "created_at": None}, "not_patient"),
        ({"created_at": None}, "before_launch"),
        ({"email": "a@test.example.invalid"}, "included"),
        ({"email": "a@test.example "}, "included"),
        ({"email": "a@testxexample"}, "included"),
        ({"email": ""}, "included"),
    ]
    data_dir = tables(
        users=[user(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    )
    statuses = collect_by_key(
        queries.flow_population_audit(spark, data_dir), "user_id", "status"
    )
    assert statuses == {n: status for n, (_, status) in enumerate(cases)}


def test_daily_milestones_ignore_pre_launch_events(spark, tables):
    pre_launch = {"created_at": "2026-07-01", "starts_at": "2026-07-02"}
    data_dir = tables(
        users=[user(1)],
        meetings=[
            meeting(1, **pre_launch),
            meeting(1),
            meeting(1, created_at="2026-08-04"),
        ],
        prescriptions=[
            prescription(1, ts) for ts in ("2026-07-03", "2027-01-01", "2027-01-02")
        ],
    )
    daily_df = queries.daily_milestones(spark, data_dir)
    assert daily_df.count() == 170
    assert collect_by_key(
        daily_df.unpivot("day", None, "measure", "n").where("n > 0"), "measure", "day"
    ) == {
        "ac": day("2026-08-01"),
        "bk": day("2026-08-03"),
        "md": day("2026-08-05"),
        "rx": day("2027-01-01"),
    }
    assert collect_single_row(queries.account_milestones(spark, data_dir))[
        "consult_at"
    ] == at("2026-07-02")


def test_daily_milestones_respect_custom_launch_config(spark, tables):
    launch = Launch(
        date(2030, 2, 1), datetime(2030, 2, 3), "spring", "member", "@Staff.example"
    )
    eligible_fields = {
        "created_at": "2030-02-02",
        "landing_source": "spring",
        "user_type": "member",
    }
    users = [
        user(1, **eligible_fields),
        user(2, **eligible_fields, email="a@staff.example"),
        user(3),
    ]
    daily_df = queries.daily_milestones(spark, tables(users=users), launch)
    assert collect_by_key(daily_df, "day", "ac") == {
        date(2030, 2, n): int(n == 2) for n in (1, 2, 3)
    }


def test_conversion_excludes_accounts_younger_than_horizon(spark, tables):
    data_dir = tables(
        users=[
            user(1, created_at="2027-01-04 06:00"),
            user(2, created_at="2027-01-04 06:01"),
        ],
        subscriptions=[trial(1, created_at=AS_OF), trial(2, created_at=AS_OF)],
    )
    trials_df = queries.signup_week_conversion(spark, data_dir).where(
        "milestone = 'trial'"
    )
    assert_rows_equal(
        trials_df.select("horizon_days", "mature", "reached", "pct"),
        [(1, 1, 1, 100.0), (7, 0, 0, None), (14, 0, 0, None), (30, 0, 0, None)],
    )


def test_retention_counts_refills_once_per_completed_period(spark, tables):
    issue_dates = ["2026-11-05", "2026-11-06", "2026-12-05 23:00", "2027-01-05"]
    data_dir = tables(
        users=[user(1), user(2)],
        prescriptions=[
            *(prescription(1, ts) for ts in issue_dates),
            prescription(2, "2026-11-06"),
        ],
    )
    november = day("2026-11-01")
    assert_rows_equal(
        queries.prescription_retention(spark, data_dir),
        [(november, 1, 2, 1, 50.0), (november, 2, 1, 0, 0.0)],
    )


def test_wait_curve_censors_recent_signups(spark, tables):
    data_dir = tables(
        users=[user(1), user(2), user(3, created_at="2027-01-03")],
        meetings=[
            meeting(1),
            meeting(2, starts_at="2026-07-25"),
            meeting(2, **NO_SHOW_FIELDS),
        ],
    )
    assert_rows_equal(
        queries.consult_wait_curve(spark, data_dir).drop("landing_source"),
        [(2, 3, 0, 1, 1.0), (4, 2, 1, 0, 0.5), (156, 1, 0, 1, 0.5)],
    )
    assert_rows_equal(
        queries.flow_baseline_comparison(spark, data_dir),
        [("new", 3, 2, 1, 100 / 3, 4.0), ("old", 0, 0, 0, None, None)],
    )


def test_conversion_lift_uses_two_proportion_z_score(spark, tables):
    baseline = {"landing_source": None, "created_at": "2026-06-30 23:59"}
    data_dir = tables(
        users=[
            user(1),
            user(2),
            user(3, **baseline),
            user(4, **baseline),
            user(5, segment="new"),
        ],
        subscriptions=[trial(1), trial(2, trial_end_at=None)],
    )
    z_scores = collect_by_key(
        queries.flow_conversion_lift(spark, data_dir), "outcome", "z_score"
    )
    assert z_scores == {"activation": pytest.approx(2.0), "booking": None, "app": None}


def test_recovery_audiences_overwrite_previous_output(spark, tables, tmp_path):
    store_path = str(tmp_path / "lists")
    base_tables = {
        "users": [user(1), user(2, email="")],
        "subscriptions": [trial(1, trial_end_at=AS_OF), trial(2)],
        "health_profiles": [profile(1, "qualified")],
    }
    before_df = queries.recovery_audiences(
        spark, tables(**base_tables), store=store_path
    )
    after_df = queries.recovery_audiences(
        spark, tables(**base_tables, meetings=[meeting(1)]), store=store_path
    )
    assert collect_by_key(before_df, "audience", "user_id") == {
        "booking": 1,
        "pre_renewal": 1,
    }
    assert collect_by_key(after_df, "audience", "user_id") == {
        "app_install": 1,
        "pre_renewal": 1,
    }


def test_identity_groups_link_accounts_by_non_empty_email_or_device_token(
    spark, tables
):
    data_dir = tables(
        users=[
            user(1),
            user(2, email=email_address(1)),
            user(3),
            user(4, email=""),
            user(5, email=""),
        ],
        device_tokens=[
            *(device(n, token="tablet") for n in (0, 2, 3)),
            *(device(n, token="") for n in (4, 5)),
            device(4, token=email_address(1)),
        ],
    )
    groups_df = queries.account_identity_groups(spark, data_dir)
    assert_rows_equal(
        groups_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    )
