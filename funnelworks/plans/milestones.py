"""Milestone metrics: first trial, booking, consult, prescription and app install per account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, percentile_approx

from funnelworks.functions.numbers import percent
from funnelworks.functions.times import (
    DAY,
    HOUR,
    interval_lit,
    elapsed,
    first_day_of,
    timestamp_lit,
)
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import conditional_counts, earliest_per_key
from funnelworks.operators.frames import union_all
from funnelworks.operators.joins import salted_join
from funnelworks.operators.series import (
    count_by_day,
    fill_calendar,
    first_timestamps_per_key,
)
from funnelworks.plans.meetings import summarize_meetings, meeting_times
from funnelworks.plans.population import join_on_email
from funnelworks.plans.trials import trial_days, filter_trial_subscriptions

# New accounts, trial starts, first bookings, first attended consults and first prescriptions.
DAILY_MEASURES = ("ac", "tr", "bk", "md", "rx")

MILESTONES = ("trial", "booking", "consult", "prescription", "install")
HORIZON_DAYS = (1, 7, 14, 30)
DELAY_PERCENTILES = (50, 90, 99)


def milestone_counts(
    accounts: DataFrame,
    launch: Launch,
    *,
    subscriptions: DataFrame,
    meetings: DataFrame,
    prescriptions: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the :data:`DAILY_MEASURES` per group and ``day``, omitting days with no activity.

    A person can start trials on several days, so the sum of ``tr`` may exceed the funnel's trial
    count. ``bk``, ``md`` and ``rx`` count each person once, on their first occurrence since launch.
    """
    prescription_times = prescriptions.selectExpr(
        "patient_id AS user_id", "issued_at AS rx"
    )
    facts_by_user = [
        trial_days(subscriptions, launch).withColumnRenamed("day", "tr"),
        first_timestamps_per_key(prescription_times, "user_id", launch.start),
    ]
    facts_by_email = summarize_meetings(meetings, launch).select("email", "bk", "md")
    distinct_emails = accounts.select(*by, "email").distinct()

    timestamp_dfs = [
        accounts.select(*by, col("created_at").alias("ac")),
        accounts.select(*by, "user_id").join(union_all(facts_by_user), "user_id"),
        join_on_email(
            distinct_emails, facts_by_email, "inner", accounts=accounts, by=by
        ),
    ]
    return count_by_day(union_all(timestamp_dfs), DAILY_MEASURES, by).where(
        col("day") <= launch.today
    )


def daily_milestones(
    accounts: DataFrame, launch: Launch, by: Sequence[str] = (), **facts: DataFrame
) -> DataFrame:
    """Return :func:`milestone_counts` for every day since launch, zero-filling missing days."""
    counts = milestone_counts(accounts, launch, by=by, **facts)
    groups = accounts.select(*by).distinct() if by else None
    return fill_calendar([counts], launch.start, launch.today, groups)


def account_milestones(
    accounts: DataFrame,
    launch: Launch,
    *,
    subscriptions: DataFrame,
    meetings: DataFrame,
    prescriptions: DataFrame,
    device_tokens: DataFrame,
) -> DataFrame:
    """Add ``<milestone>_at`` columns with the time each account first reached each milestone."""
    timestamp_dfs = [
        filter_trial_subscriptions(subscriptions).selectExpr(
            "user_id", "created_at AS trial_at"
        ),
        prescriptions.selectExpr(
            "patient_id AS user_id", "issued_at AS prescription_at"
        ),
        device_tokens.selectExpr("user_id", "created_at AS install_at"),
    ]
    first_by_user = earliest_per_key(union_all(timestamp_dfs), "user_id")
    first_by_email = earliest_per_key(meeting_times(meetings, launch), "email")
    joined = salted_join(accounts, first_by_email, ["email"], "left").join(
        first_by_user, "user_id", "left"
    )
    return joined.select(*accounts.columns, *(f"{name}_at" for name in MILESTONES))


def signup_week_conversion(
    milestones: DataFrame, launch: Launch, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute the conversion rate per sign-up week, milestone and horizon.

    Only ``mature`` accounts, whose horizon has elapsed, count, to avoid understating recent cohorts.
    """
    keys = {
        "signup_week": first_day_of("week", "created_at"),
        "horizon_days": explode(lit(list(horizons))),
    }
    deadline = col("created_at") + col("horizon_days") * interval_lit(DAY)
    is_mature = col("deadline") <= timestamp_lit(launch.as_of)
    reached_conditions = {
        name: is_mature & expr(f"{name}_at <= deadline") for name in MILESTONES
    }
    account_horizons = milestones.withColumns(keys).withColumn("deadline", deadline)
    return (
        conditional_counts(
            account_horizons, {"mature": is_mature, **reached_conditions}, list(keys)
        )
        .unpivot([*keys, "mature"], list(MILESTONES), "milestone", "reached")
        .select("signup_week", "milestone", "horizon_days", "mature", "reached")
        .withColumn("pct", percent("reached", "mature"))
    )


def milestone_delays(
    milestones: DataFrame, by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate percentiles of the hours from sign-up to each milestone.

    The relative rank error is 1 / ``accuracy``. Milestones that predate the account are excluded.
    """
    delay_cols = [
        elapsed("created_at", f"{name}_at", HOUR).alias(name) for name in MILESTONES
    ]
    delays = milestones.unpivot(list(by), delay_cols, "milestone", "hours").where(
        "hours >= 0"
    )
    percentiles = percentile_approx(
        "hours", [p / 100 for p in DELAY_PERCENTILES], accuracy
    )
    return delays.groupBy(*by, "milestone").agg(
        count("*").alias("accounts"),
        *(
            percentiles[index].alias(f"p{p}_hours")
            for index, p in enumerate(DELAY_PERCENTILES)
        ),
    )
