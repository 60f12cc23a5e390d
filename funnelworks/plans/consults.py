"""Doctors' consult verdicts, stored in a separate database that shares the same user ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from funnelworks.functions.rules import first_match
from funnelworks.operators.aggregates import conditional_counts

VERDICT_CELLS = {
    f"{prefix}_{verdict}": f"{subscription_filter} AND verdict = '{verdict}'"
    for prefix, subscription_filter in (("sub", "active"), ("unsub", "NOT active"))
    for verdict in ("qual", "disq", "none")
}

# Members with a null subscription state match no crosstab cell, so both subtotals exclude them.
OUTCOME_COUNTS = {
    "reached": "true",
    "qualified": "active IS NOT NULL AND verdict = 'qual'",
    "disqualified": "active IS NOT NULL AND verdict = 'disq'",
    **VERDICT_CELLS,
}


def drop_soft_deleted(df: DataFrame, deleted_at: str = "deleted_at") -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.where(col(deleted_at).isNull())


def normalize_verdict(status: Column) -> Column:
    """Map a status to its verdict code, using "none" if it is undecided, unknown or null."""
    return first_match(
        {"qual": status == "qualified", "disq": status == "unqualified"}, "none"
    )


def with_verdicts(members: DataFrame, health_profiles: DataFrame) -> DataFrame:
    """Add each member's ``live_profiles`` count and the ``verdict`` for their maximum status."""
    live_profiles = drop_soft_deleted(health_profiles)
    profile_summary = live_profiles.groupBy("user_id").agg(
        count("*").alias("live_profiles"),
        F.max("qualification_status").alias("verdict"),
    )
    enriched_members = members.join(profile_summary, "user_id", "left").fillna(
        0, ["live_profiles"]
    )
    return enriched_members.withColumn("verdict", normalize_verdict(col("verdict")))


def consult_verdicts(members: DataFrame, health_profiles: DataFrame) -> DataFrame:
    """Return the trial members who attended a consult, with their verdicts."""
    return with_verdicts(members.where("bucket = 'seen'"), health_profiles)


def consult_outcomes(
    members: DataFrame, health_profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count verdicts by subscription state, including totals."""
    return conditional_counts(
        consult_verdicts(members, health_profiles), OUTCOME_COUNTS, by
    )
