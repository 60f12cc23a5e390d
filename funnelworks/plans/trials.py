"""The trial cohort: lifecycle status of everyone who started a trial since launch.

A member is identified by email and represented by their latest trial. Unlike the account funnel,
the cohort filters on the trial date rather than the account creation date.
"""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    expr,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from funnelworks.functions.rules import first_match
from funnelworks.functions.times import interval_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts, latest_per_key
from funnelworks.operators.frames import explode_records, union_all
from funnelworks.operators.series import active_days, count_active_spans_by_day
from funnelworks.plans.meetings import SCHEDULED, meeting_activity, with_meeting_status
from funnelworks.plans.population import (
    filter_flow_patients,
    join_on_email,
    since_launch,
)

BUCKETS = ("seen", "scheduled", "stuck", "gone")
STUCK_REASONS = ("noshow", "never", "cancel")
TRIAL_ORDER = ("created_at", "subscription_id")

COHORT_COUNTS = {
    "trials": "true",
    **{bucket: f"bucket = '{bucket}'" for bucket in BUCKETS},
    "unsub": "NOT active",
    "unsub_after_dr": "NOT active AND bucket = 'seen'",
    **{f"st_{reason}": f"stuck_reason = '{reason}'" for reason in STUCK_REASONS},
}

_TRIAL_FLAGS = {"trials": "true", "in_trial": "active", "cancelled": "NOT active"}


def filter_trial_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions that began as a trial, with ``id`` renamed to ``subscription_id``."""
    trials = subscriptions.where("trial_end_at IS NOT NULL")
    return trials.withColumnRenamed("id", "subscription_id")


def summarize_trials(subscriptions: DataFrame) -> DataFrame:
    """Return each account's latest trial, with flags and start days aggregated over all its trials.

    The result can be passed as ``subscriptions`` to :func:`trial_flags`, :func:`trial_days` and
    :func:`get_latest_trials`.
    """
    trial = struct("created_at", "id", "active", "trial_end_at")
    accounts = subscriptions.where("trial_end_at IS NOT NULL").groupBy("user_id")
    return accounts.agg(
        F.max(trial).alias("newest"),
        *(
            bool_or(expr(condition)).alias(flag)
            for flag, condition in _TRIAL_FLAGS.items()
        ),
        collect_set(to_date("created_at")).alias("days"),
    ).select("user_id", "newest.*", *_TRIAL_FLAGS, "days")


def trial_flags(subscriptions: DataFrame) -> DataFrame:
    """Return ``user_id`` rows with flags for any trial, an active trial and a cancelled trial."""
    if "days" in subscriptions.columns:
        return subscriptions.select("user_id", *_TRIAL_FLAGS)
    flags = (f"{condition} AS {flag}" for flag, condition in _TRIAL_FLAGS.items())
    return filter_trial_subscriptions(subscriptions).selectExpr("user_id", *flags)


def trial_days(subscriptions: DataFrame, launch: Launch) -> DataFrame:
    """Return one row per ``user_id`` and trial start ``day`` since launch."""
    recent_trials = filter_trial_subscriptions(subscriptions).where(
        since_launch(launch)
    )
    if "days" not in recent_trials.columns:
        return active_days(recent_trials, "user_id", "created_at")
    return recent_trials.selectExpr("user_id", "explode(days) AS day").where(
        col("day") >= launch.start
    )


def get_latest_trials(
    users: DataFrame, subscriptions: DataFrame, launch: Launch, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest trial since launch for each email among the flow's patients.

    Trials are deduplicated per account before the join, so neither a high-volume account nor a
    shared email sends all of its rows to a single task.
    """
    trials = filter_trial_subscriptions(subscriptions).where(since_launch(launch))
    patients = filter_flow_patients(users, launch).select("user_id", "email", *by)
    per_account = latest_per_key(trials, ["user_id"], TRIAL_ORDER).join(
        patients, "user_id"
    )
    return latest_per_key(per_account, ["email", *by], TRIAL_ORDER)


def lifecycle_bucket() -> Column:
    """Return a member's lifecycle bucket.

    Attendance takes precedence over cancellation, and a null ``active`` is not a cancellation.
    """
    rules = {"seen": "attended", "gone": ~col("active"), "scheduled": "upcoming"}
    return first_match(rules, "stuck")


def trial_members(
    users: DataFrame,
    subscriptions: DataFrame,
    meetings: DataFrame,
    launch: Launch,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each member's latest trial with their ``bucket`` and, if stuck, ``stuck_reason``."""
    trials = get_latest_trials(users, subscriptions, launch, by)
    activity = meeting_activity(meetings, launch)
    reason = first_match(
        {"noshow": "no_show", "never": col("meeting_count").isNull()}, "cancel"
    )
    return (
        join_on_email(
            trials,
            activity,
            "left",
            accounts=filter_flow_patients(users, launch),
            by=by,
        )
        .withColumn("bucket", lifecycle_bucket())
        .withColumn("stuck_reason", when(col("bucket") == "stuck", reason))
        .select(*trials.columns, "bucket", "stuck_reason")
    )


def trial_cohort(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of :func:`trial_members` into the ten cohort counts."""
    return conditional_counts(members, COHORT_COUNTS, by)


def trial_cohort_per_group(
    users: DataFrame,
    subscriptions: DataFrame,
    meetings: DataFrame,
    launch: Launch,
    by: Sequence[str],
) -> DataFrame:
    """Compute cohort counts for every user group, zero-filling groups with no members."""
    counts = trial_cohort(trial_members(users, subscriptions, meetings, launch, by), by)
    return add_up([users.select(*by), counts], by)


def trial_cohort_history(
    users: DataFrame, subscriptions: DataFrame, meetings: DataFrame, launch: Launch
) -> DataFrame:
    """Compute daily snapshots of the bucket counts since launch, at ``as_of``'s time of day.

    A member is evaluated only on days when their state changed, rather than on every day. Changes
    are pre-aggregated by day, so even a shared email has at most one row per day.
    """
    changes = [
        _build_trial_changes(users, subscriptions, launch),
        _build_meeting_changes(meetings, launch),
    ]
    aggs = {
        "trial": F.max("trial"),
        "ahead": F.sum("ahead"),
        "attended": bool_or("attended"),
    }
    running_window = Window.partitionBy("email").orderBy("since")
    spans = (
        union_all(changes)
        .where(col("since") <= launch.today)
        .groupBy("email", "since")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(
            "since",
            lead("since").over(running_window).alias("until"),
            *(agg.over(running_window).alias(name) for name, agg in aggs.items()),
        )
        .where("trial IS NOT NULL")
        .withColumns({"active": col("trial.active"), "upcoming": col("ahead") > 0})
        .withColumn("measure", lifecycle_bucket())
    )
    daily_counts = count_active_spans_by_day(spans, BUCKETS, launch.start, launch.today)
    return daily_counts.select("day", sum(map(col, BUCKETS)).alias("trials"), *BUCKETS)


def trial_definition_gap(
    users: DataFrame, subscriptions: DataFrame, launch: Launch
) -> DataFrame:
    """Return emails whose trial counts differ between the cohort, the funnel and the trend."""
    days = active_days(
        filter_trial_subscriptions(subscriptions), "user_id", "created_at"
    )
    date_filters = {
        "recent": col("day") >= launch.start,
        "in_trend": col("day").between(launch.start, launch.today),
    }
    patients = filter_flow_patients(users, launch).withColumn(
        "is_new", since_launch(launch)
    )
    return (
        conditional_counts(days, date_filters, ["user_id"])
        .join(patients, "user_id")
        .groupBy("email")
        .agg(
            expr("max(least(recent, 1)) AS in_cohort"),
            expr("count_if(is_new) AS in_funnel"),
            expr("sum(IF(is_new, in_trend, 0)) AS in_trend"),
        )
        .where("in_cohort <> in_funnel OR in_funnel <> in_trend")
    )


def _build_trial_changes(
    users: DataFrame, subscriptions: DataFrame, launch: Launch
) -> DataFrame:
    """Return each email's ``trial`` changes, with ``since`` as the effective date."""
    trials = filter_trial_subscriptions(subscriptions).where(since_launch(launch))
    dated_trials = trials.withColumn(
        "since", _first_cutoff_after(col("created_at"), launch)
    )
    return (
        latest_per_key(dated_trials, ["user_id", "since"], TRIAL_ORDER)
        .join(filter_flow_patients(users, launch).select("user_id", "email"), "user_id")
        .select("email", "since", struct(*TRIAL_ORDER, "active").alias("trial"))
    )


def _build_meeting_changes(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Emit two ``ahead`` deltas per scheduled meeting: +1 when booked and -1 once it is past."""
    scheduled = with_meeting_status(meetings, launch).where(col("state") == SCHEDULED)
    booked_since = _first_cutoff_after(col("created_at"), launch)
    past_since = _first_cutoff_after(greatest("created_at", "starts_at"), launch)
    changes = [
        {"since": booked_since, "ahead": 1, "attended": False},
        {"since": past_since, "ahead": -1, "attended": ~col("no_show")},
    ]
    return explode_records(
        scheduled.dropna(subset=["created_at", "starts_at"]), ["email"], changes
    )


def _first_cutoff_after(ts: Column, launch: Launch) -> Column:
    time_of_day = interval_lit(launch.as_of - datetime.combine(launch.today, time.min))
    return greatest(to_date(ts - time_of_day) + 1, lit(launch.start))
