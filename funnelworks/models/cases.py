"""Feature engineering for the meeting no-show and trial cancellation models.

Each example is a row with numeric features and a boolean ``outcome`` label, which is null until
known. To avoid leakage, features only use data that would be available at scoring time.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from funnelworks.functions.times import DAY, HOUR, interval_lit, elapsed, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import earliest_per_key
from funnelworks.operators.frames import explode_records
from funnelworks.operators.joins import salted_join
from funnelworks.operators.timelines import asof_join_totals
from funnelworks.plans.meetings import SCHEDULED
from funnelworks.plans.population import as_accounts, normalize_email, in_flow
from funnelworks.plans.trials import filter_trial_subscriptions

# Trial features only use activity up to this long after the trial starts.
TRIAL_OBSERVATION = timedelta(hours=72)

NO_SHOW_FEATURES = {
    "notice": "log1p(greatest(days_ahead, 0))",
    "early_morning": "hour(starts_at) < 9",
    "evening": "hour(starts_at) >= 18",
    "weekend": "weekday(to_date(starts_at)) >= 5",
    "has_booked": "booked_before > 0",
    "has_missed": "missed_before > 0",
    "missed_share": "missed_before / (missed_before + booked_before + 1)",
}
CANCELLATION_FEATURES = {
    "hesitation": "log1p(least(greatest(hours_to_trial, 0), 48))",
    "old_account": "hours_to_trial > 7 * 24",
    "late_at_night": "hour(created_at) >= 21",
    "booked_early": "booked_at < observed_until",
    "installed_early": "installed_at < observed_until",
    "new_flow": "in_flow",
}


def build_no_show_dataset(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Build one example per scheduled meeting from its timing and the user's history at booking."""
    with_email = meetings.withColumn("email", normalize_email("user_email"))
    bookings = with_email.where(col("state") == SCHEDULED).dropna(
        subset=["created_at", "starts_at"]
    )
    history_events = [
        {"known_at": col("created_at"), "booked_before": 1, "missed_before": 0},
        {"known_at": col("user_no_show_at"), "booked_before": 0, "missed_before": 1},
    ]
    with_history = asof_join_totals(
        bookings.select("id", "email", "created_at", "starts_at", "user_no_show_at"),
        explode_records(with_email, ["email"], history_events),
        key="email",
        row_id="id",
        at="created_at",
        moment="known_at",
    )

    # Exclude a meeting's own no-show if it predates the booking, since it would leak the label.
    own_no_show = F.expr("IF(email IS NOT NULL AND user_no_show_at < created_at, 1, 0)")
    has_started = col("starts_at") < timestamp_lit(launch.as_of)
    derived_cols = {
        "missed_before": col("missed_before") - own_no_show,
        "days_ahead": elapsed("created_at", "starts_at", DAY),
        "outcome": when(has_started, col("user_no_show_at").isNotNull()),
    }
    return with_history.withColumns(derived_cols).selectExpr(
        "id AS meeting_id",
        "starts_at",
        "outcome",
        *_numeric_feature_exprs(NO_SHOW_FEATURES),
    )


def build_cancellation_dataset(
    subscriptions: DataFrame,
    users: DataFrame,
    meetings: DataFrame,
    device_tokens: DataFrame,
    launch: Launch,
) -> DataFrame:
    """Build one example per trial with a known user, from its start and early activity."""
    accounts = as_accounts(users).withColumn("in_flow", in_flow(launch))
    accounts = accounts.selectExpr(
        "user_id", "email", "created_at AS signed_up_at", "in_flow"
    )
    bookings = meetings.select(normalize_email("user_email"), "created_at").toDF(
        "email", "booked_at"
    )
    installs = device_tokens.selectExpr("user_id", "created_at AS installed_at")
    user_activity = salted_join(
        accounts, earliest_per_key(bookings, "email"), ["email"], "left"
    )
    user_activity = user_activity.join(
        earliest_per_key(installs, "user_id"), "user_id", "left"
    )

    trials = filter_trial_subscriptions(subscriptions).where("created_at IS NOT NULL")
    derived_cols = {
        "hours_to_trial": elapsed("signed_up_at", "created_at", HOUR),
        "observed_until": col("created_at") + interval_lit(TRIAL_OBSERVATION),
        "outcome": ~col("active"),
    }
    return (
        salted_join(trials, user_activity, ["user_id"])
        .withColumns(derived_cols)
        .selectExpr(
            "subscription_id",
            "created_at",
            "outcome",
            *_numeric_feature_exprs(CANCELLATION_FEATURES),
        )
    )


def _numeric_feature_exprs(features: Mapping[str, str]) -> list[str]:
    return [f"coalesce(double({expr}), 0) AS {name}" for name, expr in features.items()]
