"""Recovery campaign lift: compare email recipients with non-recipients.

Audiences are reconstructed as of weekly cutoffs, and an email address counts once per audience, at
the first cutoff where it qualifies. Rows are pre-aggregated by week, and a person is evaluated only
in weeks with activity rather than at every cutoff. Recipients are not randomized, so the lift is
observational and does not establish causation.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    datediff,
    floor,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    struct,
    to_date,
    when,
)

from funnelworks.functions.rules import first_match, holds
from funnelworks.functions.times import interval_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts
from funnelworks.operators.frames import df_from_values, explode_records, union_all
from funnelworks.operators.joins import salted_join
from funnelworks.plans.billing import CHANGE_ORDER, filter_valid_changes
from funnelworks.plans.consults import drop_soft_deleted, normalize_verdict
from funnelworks.plans.meetings import SCHEDULED
from funnelworks.plans.population import (
    normalize_email,
    filter_flow_patients,
    since_launch,
)
from funnelworks.plans.trials import (
    TRIAL_ORDER,
    lifecycle_bucket,
    filter_trial_subscriptions,
)
from funnelworks.runtime import materialize

# Campaign ID that targets each audience.
CAMPAIGNS = {"booking": 428, "no_show": 405, "reschedule": 409, "app_install": 415}

# Offset of the weekly cutoff from Monday 00:00. A delivery counts toward the next cutoff.
CUTOFF_TIME = timedelta(hours=6)
RECOVERY_WEEKS = 2


def recovery_effect(
    launch: Launch,
    *,
    users: DataFrame,
    subscriptions: DataFrame,
    subscription_changes: DataFrame,
    meetings: DataFrame,
    health_profiles: DataFrame,
    device_tokens: DataFrame,
    campaign_deliveries: DataFrame,
) -> DataFrame:
    """Count mailed and unmailed members per audience, and those who later booked or installed.

    Only cutoffs whose recovery window has ended by ``as_of`` are included.
    """
    patients = _build_patient_attributes(users, health_profiles, device_tokens, launch)
    event_dfs = [
        _build_trial_states(patients, subscriptions, subscription_changes, launch),
        _build_meeting_changes(meetings, launch),
        _get_reminder_deliveries(campaign_deliveries, launch),
    ]
    last_week = (launch.as_of - _first_cutoff(launch)).days // 7 - RECOVERY_WEEKS
    in_scope = (col("email") != "") & col("week").between(0, last_week + RECOVERY_WEEKS)
    snapshots = _build_weekly_snapshots(union_all(event_dfs).where(in_scope)).where(
        col("week") <= last_week
    )

    first_outcome = min_by(struct("mailed", "recovered"), "week").alias("first")
    members = (
        _build_audience_memberships(snapshots)
        .groupBy("email", "audience")
        .agg(first_outcome)
    )
    group_conditions = {"mailed": "first.mailed", "unmailed": "NOT first.mailed"}
    recovery_conditions = {
        f"{name}_recovered": f"{group_conditions[name]} AND first.recovered"
        for name in group_conditions
    }
    counts = conditional_counts(
        members, group_conditions | recovery_conditions, ["audience"]
    )
    lift = F.expr(
        "try_divide(mailed_recovered, mailed) - try_divide(unmailed_recovered, unmailed)"
    )
    all_audiences = df_from_values(users.sparkSession, "audience", CAMPAIGNS)
    return add_up([all_audiences, counts], ["audience"]).withColumn("lift", lift)


def _build_weekly_snapshots(events: DataFrame) -> DataFrame:
    """Build cumulative state per email and week, with that week's campaigns and a rebooked flag."""
    agg_exprs = {
        "trial": F.max("trial"),
        "bookings": F.sum("bookings"),
        "ahead": F.sum("ahead"),
        "attended": bool_or("attended"),
        "missed": bool_or("missed"),
    }
    weekly = events.groupBy("email", "week").agg(
        collect_set("campaign_id").alias("mails"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    email_window = Window.partitionBy("email").orderBy("week")
    rebooked = F.sum("bookings").over(email_window.rangeBetween(1, RECOVERY_WEEKS)) > 0
    cumulative_cols = {
        name: expr.over(email_window) for name, expr in agg_exprs.items()
    }
    return weekly.withColumns({"rebooked": rebooked, **cumulative_cols}).where(
        "trial IS NOT NULL"
    )


def _build_audience_memberships(snapshots: DataFrame) -> DataFrame:
    """Return one row per email, week and ``audience``, with ``mailed`` and ``recovered`` flags."""
    week = col("week")
    install_week = col("trial.install_week")
    stuck_audience = first_match(
        {"no_show": "missed", "reschedule": col("bookings") > 0}, "booking"
    )
    needs_install = col("trial.qualified") & ~holds(install_week <= week)
    bucket = lifecycle_bucket()
    audience = when(bucket == "stuck", stuck_audience).when(
        (bucket == "seen") & needs_install, "app_install"
    )
    campaign_map = map_from_arrays(lit(list(CAMPAIGNS)), lit(list(CAMPAIGNS.values())))
    install_recovered = when(
        col("audience") == "app_install", install_week <= week + RECOVERY_WEEKS
    )
    return (
        snapshots.withColumns(
            {"active": col("trial.active"), "upcoming": col("ahead") > 0}
        )
        .withColumn("audience", audience)
        .where("audience IS NOT NULL")
        .withColumn("mailed", array_contains("mails", campaign_map[col("audience")]))
        .withColumn("recovered", holds(install_recovered.otherwise(col("rebooked"))))
    )


def _build_patient_attributes(
    users: DataFrame, profiles: DataFrame, devices: DataFrame, launch: Launch
) -> DataFrame:
    """Return the flow's patients with their ``qualified`` flag and first ``install_week``."""
    facts = [
        drop_soft_deleted(profiles).select("user_id", "qualification_status"),
        devices.select("user_id", "created_at"),
    ]
    is_qualified = normalize_verdict(F.max("qualification_status")) == "qual"
    install_week = _next_cutoff_index(F.min("created_at"), launch)
    facts_by_user = union_all(facts).groupBy("user_id")
    attributes = facts_by_user.agg(
        is_qualified.alias("qualified"), install_week.alias("install_week")
    )
    return (
        filter_flow_patients(users, launch)
        .select("user_id", "email")
        .join(attributes, "user_id", "left")
    )


def _build_trial_states(
    patients: DataFrame, subscriptions: DataFrame, changes: DataFrame, launch: Launch
) -> DataFrame:
    """Return one ``trial`` struct per state. The maximum is the latest trial's latest state."""
    trials_since_launch = filter_trial_subscriptions(subscriptions).where(
        since_launch(launch)
    )
    trials = materialize(
        salted_join(
            trials_since_launch.select("user_id", *TRIAL_ORDER), patients, ["user_id"]
        )
    )
    trial_changes = salted_join(
        filter_valid_changes(changes), trials, ["subscription_id"]
    )
    return union_all([trials.withColumn("active", lit(True)), trial_changes]).select(
        "email",
        _next_cutoff_index(greatest("created_at", "changed_at"), launch).alias("week"),
        struct(
            *TRIAL_ORDER, *CHANGE_ORDER, "active", "qualified", "install_week"
        ).alias("trial"),
    )


def _build_meeting_changes(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Emit two delta rows per meeting. If scheduled, ``ahead`` is +1 at booking and -1 at start."""
    missed = col("user_no_show_at").isNotNull()
    is_scheduled = holds(col("state") == SCHEDULED) & col("starts_at").isNotNull()
    booking_week, meeting_week = (
        greatest(_next_cutoff_index(ts, launch), lit(0))
        for ts in (col("created_at"), greatest("created_at", "starts_at"))
    )
    upcoming_delta = is_scheduled.cast("int")
    attended = is_scheduled & ~missed
    changes = [
        {
            "week": booking_week,
            "bookings": 1,
            "ahead": upcoming_delta,
            "missed": missed,
            "attended": False,
        },
        {
            "week": meeting_week,
            "bookings": 0,
            "ahead": -upcoming_delta,
            "missed": False,
            "attended": attended,
        },
    ]
    valid_meetings = meetings.where("created_at IS NOT NULL").withColumn(
        "email", normalize_email("user_email")
    )
    return explode_records(valid_meetings, ["email"], changes)


def _get_reminder_deliveries(deliveries: DataFrame, launch: Launch) -> DataFrame:
    week = _next_cutoff_index(col("sent_at"), launch).alias("week")
    reminders = deliveries.where(col("campaign_id").isin(*CAMPAIGNS.values()))
    return reminders.select(
        normalize_email("email").alias("email"), week, "campaign_id"
    )


def _first_cutoff(launch: Launch) -> datetime:
    monday = launch.start + timedelta(days=-launch.start.weekday() % 7)
    return datetime.combine(monday, time.min) + CUTOFF_TIME


def _next_cutoff_index(ts: Column, launch: Launch) -> Column:
    """Return the index of the first cutoff after ``ts``; 0 is the first Monday since launch."""
    days = datediff(
        to_date(ts - interval_lit(CUTOFF_TIME)), lit(_first_cutoff(launch).date())
    )
    return floor(days / 7) + 1
