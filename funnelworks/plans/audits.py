"""Data quality audits for issues that silently drop or duplicate users in the funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from funnelworks.functions.rules import holds
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.graphs import connected_components
from funnelworks.operators.joins import salted_join
from funnelworks.plans.meetings import STATES
from funnelworks.plans.population import as_accounts, normalize_email
from funnelworks.runtime import materialize

# Map (table, check) to a SQL expression for the number of failing rows per email or user id.
# In these expressions, a column named after a table holds that table's row count for the key.
_CHECKS_BY_EMAIL = {
    ("users", "email_missing"): "IF(email <> '', 0, users)",
    (
        "users",
        "email_padded",
    ): "IF(startswith(email, ' ') OR endswith(email, ' '), users, 0)",
    ("users", "email_shared"): "IF(email <> '' AND users > 1, users, 0)",
    ("meetings", "email_unknown"): "IF(email IS NULL OR users = 0, meetings, 0)",
    ("meetings", "state_unknown"): "odd_state",
    ("meetings", "no_show_before_start"): "marked_early",
}
_CHECKS_BY_USER = {
    ("subscriptions", "user_unknown"): "IF(users = 0, subscriptions, 0)",
    ("subscriptions", "before_signup"): "predating",
    ("prescriptions", "user_unknown"): "IF(users = 0, prescriptions, 0)",
    ("device_tokens", "user_unknown"): "IF(users = 0, device_tokens, 0)",
    ("health_profiles", "user_unknown"): "IF(users = 0, health_profiles, 0)",
    (
        "health_profiles",
        "several_live",
    ): "IF(user_id IS NOT NULL AND live > 1, live, 0)",
}


def audit_integrity(
    users: DataFrame,
    subscriptions: DataFrame,
    meetings: DataFrame,
    prescriptions: DataFrame,
    device_tokens: DataFrame,
    health_profiles: DataFrame,
) -> DataFrame:
    """Run the twelve integrity checks and return ``failed`` and ``total`` row counts for each."""
    accounts = as_accounts(users)
    email_metrics = [
        accounts.selectExpr("email", "1 AS users"),
        meetings.select(
            normalize_email("user_email").alias("email"),
            lit(1).alias("meetings"),
            (~holds(col("state").isin(*STATES))).cast("int").alias("odd_state"),
            expr("int(user_no_show_at < starts_at) AS marked_early"),
        ),
    ]

    signups = accounts.selectExpr("user_id", "created_at AS signed_up")
    subscriptions_with_signup = salted_join(
        subscriptions.select("id", "user_id", "created_at"),
        signups,
        ["user_id"],
        "left",
    )
    user_metrics = [
        accounts.selectExpr("user_id", "1 AS users"),
        subscriptions_with_signup.selectExpr(
            "user_id", "1 AS subscriptions", "int(created_at < signed_up) AS predating"
        ),
        prescriptions.selectExpr("patient_id AS user_id", "1 AS prescriptions"),
        device_tokens.selectExpr("user_id", "1 AS device_tokens"),
        health_profiles.selectExpr(
            "user_id", "1 AS health_profiles", "int(deleted_at IS NULL) AS live"
        ),
    ]
    email_checks = _aggregate_checks(add_up(email_metrics, ["email"]), _CHECKS_BY_EMAIL)
    return email_checks.union(
        _aggregate_checks(add_up(user_metrics, ["user_id"]), _CHECKS_BY_USER)
    )


def resolve_identity_groups(users: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared emails or devices.

    ``group_id`` is the smallest user id in the group. An unlinked account forms its own group.
    """
    accounts = as_accounts(users)
    non_roots = connected_components(
        _build_identity_edges(accounts, device_tokens)
    ).toDF("user_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    roots = group_sizes.withColumn("user_id", col("group_id"))
    memberships = salted_join(non_roots, group_sizes, ["group_id"]).unionByName(roots)
    return accounts.join(memberships, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(group_id, user_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _build_identity_edges(accounts: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """Build star edges to the smallest user id per email or device, avoiding all-pairs edges."""
    emails = accounts.where("email <> ''")
    tokens = device_tokens.select("id", "user_id", "token").where("token <> ''")
    devices = salted_join(tokens, accounts.select("user_id"), ["user_id"])
    identifiers = materialize(
        emails.selectExpr("user_id AS a", "'email' AS kind", "email AS value").union(
            devices.selectExpr("user_id", "'device'", "token").distinct()
        )
    )
    hubs = identifiers.groupBy("kind", "value").agg(
        F.min("a").alias("b"), count("*").alias("n")
    )
    return salted_join(identifiers, hubs.where("n > 1"), ["kind", "value"]).select(
        "a", "b"
    )


def _aggregate_checks(
    key_counts: DataFrame, checks: dict[tuple[str, str], str]
) -> DataFrame:
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            zeroifnull(F.sum(expr(failed_count_expr))).alias("failed"),
            zeroifnull(F.sum(table)).alias("total"),
        )
        for (table, check), failed_count_expr in checks.items()
    )
    return key_counts.agg(array(*results).alias("results")).select(inline("results"))
