"""Metrics comparing the new flow with the baseline of earlier flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    product,
    sqrt,
    try_divide,
    when,
)

from funnelworks.functions.numbers import percent
from funnelworks.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_lit,
    elapsed_whole_units,
)
from funnelworks.launch import SIDES, Launch
from funnelworks.operators.aggregates import add_up, conditional_counts
from funnelworks.operators.frames import df_from_values
from funnelworks.operators.joins import attach_flags, salted_join
from funnelworks.operators.quantiles import exact_medians
from funnelworks.operators.timelines import asof_join_next
from funnelworks.plans.meetings import with_meeting_status, meeting_times
from funnelworks.plans.population import (
    assign_comparison_groups,
    join_on_email,
    filter_patients,
)
from funnelworks.runtime import materialize

OUTCOMES = ("activation", "booking", "app")


def baseline_comparison(
    users: DataFrame, meetings: DataFrame, launch: Launch
) -> DataFrame:
    """Compute each comparison group's no-show rate and exact median days from sign-up to consult."""
    assigned_users = assign_comparison_groups(users, launch)
    first_signups = assigned_users.groupBy("side", "email").agg(
        F.min("created_at").alias("signed_up_at")
    )
    resolved_meetings = with_meeting_status(meetings, launch).where(
        "attended OR no_show"
    )
    wait_micros = elapsed_whole_units("signed_up_at", "starts_at", MICROSECOND)
    person_metrics = materialize(
        salted_join(
            resolved_meetings.select("id", "email", "starts_at", "attended", "no_show"),
            first_signups,
            ["email"],
        )
        .groupBy("side", "email")
        .agg(
            F.min(when(col("attended") & (wait_micros >= 0), wait_micros)).alias(
                "wait"
            ),
            count_if("attended").alias("attended"),
            count_if("no_show").alias("no_shows"),
        )
        .drop("email")
    )

    all_groups = df_from_values(users.sparkSession, "side", SIDES)
    person_counts = first_signups.selectExpr("side", "1 AS people")
    counts = add_up([all_groups, person_counts, person_metrics.drop("wait")], ["side"])
    return counts.join(
        exact_medians(person_metrics, "side", SIDES, "wait"), "side", "left"
    ).select(
        *counts.columns,
        percent("no_shows", expr("attended + no_shows")).alias("no_show_rate"),
        (col("median") / (DAY / MICROSECOND)).alias("days_to_consult"),
    )


def conversion_lift(
    users: DataFrame,
    subscriptions: DataFrame,
    meetings: DataFrame,
    device_tokens: DataFrame,
    launch: Launch,
) -> DataFrame:
    """Compare new and old conversion rates per segment and outcome with a two-proportion z-score."""
    user_flags = [
        subscriptions.selectExpr("user_id", "true AS activation"),
        device_tokens.selectExpr("user_id", "true AS app"),
    ]
    assigned_users = assign_comparison_groups(users, launch).where(
        "segment IS NOT NULL"
    )
    group_cols = ["segment", "side"]
    counts_by_email = conditional_counts(
        attach_flags(assigned_users, user_flags, "user_id"),
        {"users": "true", "activation": "activation", "app": "app"},
        by=[*group_cols, "email"],
    )
    booked_emails = (
        with_meeting_status(meetings, launch)
        .selectExpr("email", "true AS booked")
        .distinct()
    )
    outcomes = (
        join_on_email(
            counts_by_email,
            booked_emails,
            "left",
            accounts=assigned_users,
            by=group_cols,
        )
        .withColumn("booking", expr("IF(booked, users, 0)"))
        .unpivot([*group_cols, "users"], list(OUTCOMES), "outcome", "hits")
    )

    pivot_aggs = (
        F.sum(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
        for side in SIDES
        for metric in ("users", "hits")
    )
    paired_counts = outcomes.groupBy("segment", "outcome").agg(*pivot_aggs).dropna()
    new_rate = expr("new_hits / new_users")
    old_rate = expr("old_hits / old_users")
    pooled_rate = expr("(new_hits + old_hits) / (new_users + old_users)")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / new_users + 1 / old_users")
    )
    return paired_counts.select(
        "segment",
        "outcome",
        "new_users",
        "old_users",
        new_rate.alias("new_rate"),
        old_rate.alias("old_rate"),
        try_divide(new_rate - old_rate, standard_error).alias("z_score"),
    )


def consult_wait_curve(
    users: DataFrame, meetings: DataFrame, launch: Launch
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to first consult for each flow.

    Patients with no consult yet are censored at ``as_of``. The window functions run on
    pre-aggregated data, with one row per flow and wait duration.
    """
    as_of = timestamp_lit(launch.as_of)
    patients = filter_patients(users, launch).where(col("created_at") < as_of)
    with_first_consult = asof_join_next(
        patients.select("user_id", "email", "landing_source", "created_at"),
        meeting_times(meetings, launch),
        key="email",
        row_id="user_id",
        at="created_at",
        moment="consult_at",
    )
    wait_days = elapsed_whole_units(
        "created_at", coalesce("consult_at", as_of), DAY
    ).cast("int")
    outcome_conditions = {
        "consults": "consult_at IS NOT NULL",
        "censored": "consult_at IS NULL",
    }

    flow_window = Window.partitionBy("landing_source")
    at_risk = expr("sum(consults + censored)").over(flow_window.orderBy(desc("days")))
    survival_prob = product(expr("1 - consults / at_risk")).over(
        flow_window.orderBy("days")
    )
    return (
        conditional_counts(
            with_first_consult.withColumn("days", wait_days),
            outcome_conditions,
            ["landing_source", "days"],
        )
        .select("landing_source", "days", at_risk.alias("at_risk"), *outcome_conditions)
        .withColumn("waiting_share", survival_prob)
    )
