"""Subscription history and paid conversion, derived from the billing change log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit, when

from funnelworks.functions.times import (
    MICROSECOND,
    interval_lit,
    first_day_of,
    timestamp_lit,
    elapsed_whole_units,
)
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import latest_per_key
from funnelworks.operators.frames import union_all
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import profile_keys
from funnelworks.operators.timelines import NearestValue, with_window_measures
from funnelworks.plans.population import filter_patients
from funnelworks.runtime import materialize

BILLING_PERIOD = timedelta(days=30)
CHANGE_ORDER = ("changed_at", "change_id")

_COHORT = ("landing_source", "kind", "cohort_month")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null subscription id, state and timestamp."""
    return changes.where(
        "subscription_id IS NOT NULL AND active IS NOT NULL AND changed_at IS NOT NULL"
    )


def build_subscription_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each subscription's active and inactive periods.

    Periods run from ``valid_from`` to ``valid_to``, which is null for the latest one. Timestamp
    ties are resolved by the highest change id, and changes that repeat the state are ignored.
    """
    key = ["subscription_id"]
    changes = filter_valid_changes(changes)
    key_profile = profile_keys(changes, key)
    states = latest_per_key(changes, [*key, "changed_at"], ["change_id"])
    prev_active = NearestValue("active", after=False)
    next_changed_at = NearestValue("changed_at", after=True)
    with_prev_state = with_window_measures(
        states, key, ["changed_at"], {"was_active": prev_active}, key_profile
    )
    transitions = with_prev_state.where("NOT (active <=> was_active)")
    periods = with_window_measures(
        transitions, key, ["changed_at"], {"valid_to": next_changed_at}, key_profile
    )
    return periods.selectExpr(*key, "changed_at AS valid_from", "valid_to", "active")


def paid_conversion(
    users: DataFrame, subscriptions: DataFrame, changes: DataFrame, launch: Launch
) -> DataFrame:
    """Count ``due`` and ``paying`` subscriptions per flow, kind, month and billing checkpoint.

    Checkpoints fall at the start of billing (the trial end, for trials) and every 30 days after.
    Subscriptions are active by default. Only the latest change before each checkpoint is kept, and
    identical checkpoint ranges are aggregated before being exploded.
    """
    billed = materialize(_get_billed_subscriptions(users, subscriptions, launch))
    billed_changes = salted_join(
        filter_valid_changes(changes), billed, ["subscription_id"]
    )
    states = union_all(
        [
            billed.withColumns({"since": lit(0), "active": lit(True)}),
            billed_changes.withColumn(
                "since", _count_checkpoints_before(col("changed_at"))
            ),
        ]
    ).where("since < checkpoints")
    next_range_start = lead("since").over(
        Window.partitionBy("subscription_id").orderBy("since")
    )
    range_counts = (
        latest_per_key(states, ["subscription_id", "since"], CHANGE_ORDER)
        .withColumn("until", coalesce(next_range_start, "checkpoints"))
        .groupBy(*_COHORT, "since", "until", "active")
        .count()
    )
    days_billed = (
        (col("checkpoint") * BILLING_PERIOD.days).cast("int").alias("days_billed")
    )
    return (
        range_counts.withColumn(
            "checkpoint", expr("explode(sequence(since, until - 1))")
        )
        .groupBy(*_COHORT, days_billed)
        .agg(expr("sum(count) AS due"), expr("sum(IF(active, count, 0)) AS paying"))
        .withColumn("share", expr("paying / due"))
    )


def _get_billed_subscriptions(
    users: DataFrame, subscriptions: DataFrame, launch: Launch
) -> DataFrame:
    """Return patient subscriptions whose billing has started, with their ``checkpoints`` count."""
    patients = filter_patients(users, launch).select("user_id", "landing_source")
    dated_subscriptions = subscriptions.where("created_at IS NOT NULL").select(
        col("id").alias("subscription_id"),
        "user_id",
        expr("IF(trial_end_at IS NULL, 'paid', 'trial') AS kind"),
        first_day_of("month", "created_at").alias("cohort_month"),
        coalesce("trial_end_at", "created_at").alias("billed_from"),
    )
    with_checkpoints = dated_subscriptions.withColumn(
        "checkpoints", _count_checkpoints_before(timestamp_lit(launch.as_of))
    )
    return salted_join(
        with_checkpoints.where("checkpoints > 0"), patients, ["user_id"]
    ).drop("user_id")


def _count_checkpoints_before(cutoff: Column) -> Column:
    periods = elapsed_whole_units(
        "billed_from", cutoff - interval_lit(MICROSECOND), BILLING_PERIOD
    )
    return when(col("billed_from") < cutoff, periods + 1).otherwise(0)
