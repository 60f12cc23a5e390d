"""Mailing lists for the follow-up campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from funnelworks.functions.times import interval_lit, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.joins import attach_flags
from funnelworks.plans.consults import with_verdicts

RENEWAL_NOTICE = timedelta(days=3)


def build_recovery_audiences(
    members: DataFrame,
    health_profiles: DataFrame,
    device_tokens: DataFrame,
    launch: Launch,
) -> DataFrame:
    """Return one row per ``audience`` and matching trial member with a non-empty email."""
    now = timestamp_lit(launch.as_of)
    trial_end = col("trial_end_at")
    ends_soon = (trial_end >= now) & (trial_end < now + interval_lit(RENEWAL_NOTICE))
    audiences = {
        "booking": expr("stuck_reason = 'never'"),
        "no_show": expr("stuck_reason = 'noshow'"),
        "reschedule": expr("stuck_reason = 'cancel'"),
        "app_install": expr("bucket = 'seen' AND verdict = 'qual' AND NOT installed"),
        "pre_renewal": col("active") & ends_soon,
    }
    matched_audiences = array(
        *(when(condition, name) for name, condition in audiences.items())
    )

    contactable = with_verdicts(members.where("email <> ''"), health_profiles)
    installs = device_tokens.selectExpr("user_id", "true AS installed")
    return (
        attach_flags(contactable, [installs], "user_id")
        .select(explode(matched_audiences).alias("audience"), "email", "user_id")
        .where("audience IS NOT NULL")
    )
