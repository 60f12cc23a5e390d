"""The database side of the funnel: from sign-up to trial, consult, prescription and app install.

Stages are independent counts, not an ordered sequence. The two meeting stages count emails and
the others count accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts
from funnelworks.operators.frames import df_from_values, explode_records
from funnelworks.operators.joins import attach_flags
from funnelworks.plans.meetings import summarize_meetings
from funnelworks.plans.population import join_on_email
from funnelworks.plans.trials import trial_flags

STAGES = (
    "accounts",
    "trials",
    "in_trial",
    "cancelled",
    "booked",
    "meeting_done",
    "prescribed",
    "installed",
)


def account_funnel(
    accounts: DataFrame,
    launch: Launch,
    *,
    subscriptions: DataFrame | None = None,
    meetings: DataFrame | None = None,
    prescriptions: DataFrame | None = None,
    device_tokens: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the accounts that reached each stage, omitting stages whose table is not provided."""
    flagged = _add_stage_flags(accounts, subscriptions, prescriptions, device_tokens)
    return _count_stages(accounts, flagged, meetings, launch, by)


def funnel_subtotals(
    accounts: DataFrame,
    launch: Launch,
    *,
    subscriptions: DataFrame,
    meetings: DataFrame,
    prescriptions: DataFrame,
    device_tokens: DataFrame,
) -> DataFrame:
    """Roll up the funnel by flow and segment, by flow, and overall, as indicated by ``level``.

    Distinct emails are recounted at each level, since one address can appear in several segments.
    """
    flagged = _add_stage_flags(accounts, subscriptions, prescriptions, device_tokens)
    flow = col("landing_source")
    segment = col("segment")
    levels = [
        {"level": "segment", "landing_source": flow, "segment": segment},
        {"level": "flow", "landing_source": flow, "segment": None},
        {"level": "total", "landing_source": None, "segment": None},
    ]
    keys = list(levels[0])
    expanded = explode_records(
        flagged, [name for name in flagged.columns if name not in keys], levels
    )
    counts = _count_stages(accounts, expanded, meetings, launch, keys)
    return add_up(
        [counts, df_from_values(accounts.sparkSession, "level", ["total"])], keys
    )


def _add_stage_flags(
    accounts: DataFrame,
    subscriptions: DataFrame | None,
    prescriptions: DataFrame | None,
    device_tokens: DataFrame | None,
) -> DataFrame:
    """Add a boolean flag to the accounts for each stage keyed by user id."""
    facts = []
    if subscriptions is not None:
        facts.append(trial_flags(subscriptions))
    if prescriptions is not None:
        issued = prescriptions.where("issued_at IS NOT NULL")
        facts.append(issued.selectExpr("patient_id AS user_id", "true AS prescribed"))
    if device_tokens is not None:
        facts.append(device_tokens.selectExpr("user_id", "true AS installed"))
    return attach_flags(accounts.withColumn("accounts", lit(True)), facts, "user_id")


def _count_stages(
    accounts: DataFrame,
    flagged: DataFrame,
    meetings: DataFrame | None,
    launch: Launch,
    by: Sequence[str],
) -> DataFrame:
    """Count each stage, pre-aggregating by email so a shared address joins to meetings once."""
    flags = {stage: stage for stage in STAGES if stage in flagged.columns}
    if meetings is None:
        return conditional_counts(flagged, flags, by)
    meeting_flags = summarize_meetings(meetings, launch).selectExpr(
        "email", "true AS booked", "attended AS meeting_done"
    )
    counts_by_email = conditional_counts(flagged, flags, [*by, "email"])
    joined = join_on_email(
        counts_by_email, meeting_flags, "left", accounts=accounts, by=by
    )
    stage_cols = (
        col(stage).cast("bigint") for stage in STAGES if stage in joined.columns
    )
    return add_up([joined.select(*by, *stage_cols)], by)
