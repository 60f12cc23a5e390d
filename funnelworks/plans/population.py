"""Reporting population filters. Some sources are keyed by account ID and others by email."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from funnelworks.functions import ColumnOrName
from funnelworks.functions.rules import first_match, holds
from funnelworks.functions.times import in_date_range, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import profile_keys


def normalize_email(email: ColumnOrName) -> Column:
    """Lowercase an email for joining and counting. Whitespace is not trimmed."""
    return lower(email)


def as_accounts(users: DataFrame) -> DataFrame:
    """Prepare the users' join keys: rename ``id`` to ``user_id`` and normalize ``email``."""
    return users.withColumnRenamed("id", "user_id").withColumn(
        "email", normalize_email("email")
    )


def join_on_email(
    emails: DataFrame,
    facts: DataFrame,
    how: str,
    *,
    accounts: DataFrame,
    by: Sequence[str]
) -> DataFrame:
    """Join ``emails`` (the distinct account emails per group) to ``facts`` (one row per email).

    Without groups the join is one-to-one. With groups, a shared address such as a front desk's can
    appear in every group and skew the join, so emails that are hot keys in ``accounts`` are salted.
    """
    if not by:
        return emails.join(facts, "email", how)
    return salted_join(emails, facts, ["email"], how, profile_keys(accounts, ["email"]))


def exclude_test_accounts(users: DataFrame, launch: Launch) -> DataFrame:
    """Return accounts with a non-null email outside the test domain."""
    return as_accounts(users).where(~_is_test_account(launch))


def filter_patients(users: DataFrame, launch: Launch) -> DataFrame:
    """Return non-test accounts of the configured user type, regardless of flow or sign-up date."""
    return exclude_test_accounts(users, launch).where(_is_patient(launch))


def filter_flow_patients(users: DataFrame, launch: Launch) -> DataFrame:
    """Return patients acquired through the flow, regardless of sign-up date."""
    return filter_patients(users, launch).where(in_flow(launch))


def filter_flow_population(users: DataFrame, launch: Launch) -> DataFrame:
    """Return the funnel population: the flow's patients who signed up since launch."""
    return filter_flow_patients(users, launch).where(since_launch(launch))


def assign_comparison_groups(users: DataFrame, launch: Launch) -> DataFrame:
    """Return funnel patients as ``side`` "new" and other flows' baseline patients as "old"."""
    in_baseline = in_date_range(
        "created_at", launch.baseline_start, launch.baseline_end
    )
    side_rules = {
        "new": in_flow(launch) & since_launch(launch),
        "old": ~holds(in_flow(launch)) & in_baseline,
    }
    return (
        filter_patients(users, launch)
        .withColumn("side", first_match(side_rules))
        .where("side IS NOT NULL")
    )


def audit_population(users: DataFrame, launch: Launch) -> DataFrame:
    """Label each account with a ``status``: "included" or the first matching exclusion reason."""
    exclusion_rules = {
        "no_email": col("email").isNull(),
        "test_account": _is_test_account(launch),
        "other_flow": ~holds(in_flow(launch)),
        "not_patient": ~holds(_is_patient(launch)),
        "before_launch": ~holds(since_launch(launch)),
    }
    status = first_match(exclusion_rules, "included").alias("status")
    return as_accounts(users).select("user_id", col("email").alias("email_key"), status)


def in_flow(launch: Launch) -> Column:
    """Return a predicate matching users or events in the configured flow."""
    return col("landing_source") == launch.flow


def since_launch(launch: Launch, ts_col: str = "created_at") -> Column:
    """Return a predicate matching rows whose ``ts_col`` is on or after the launch date."""
    return col(ts_col) >= timestamp_lit(launch.start)


def _is_test_account(launch: Launch) -> Column:
    return col("email").endswith(launch.test_domain.lower())


def _is_patient(launch: Launch) -> Column:
    return col("user_type") == launch.user_type
