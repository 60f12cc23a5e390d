"""Video consults, for which email is the only join key to users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from funnelworks.functions.rules import holds
from funnelworks.functions.times import HOUR, elapsed, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.graphs import trace_to_roots
from funnelworks.operators.joins import salted_join
from funnelworks.plans.population import normalize_email, since_launch

# A meeting stays in the "scheduled" state after it takes place.
SCHEDULED = "scheduled"
STATES = (SCHEDULED, "canceled", "pending")


def with_meeting_status(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Keep meetings with an ``email`` and add ``attended``, ``upcoming`` and ``no_show`` flags."""
    is_scheduled = col("state") == SCHEDULED
    has_started = col("starts_at") < timestamp_lit(launch.as_of)
    is_no_show = col("user_no_show_at").isNotNull()
    return meetings.where("user_email IS NOT NULL").withColumns(
        {
            "email": normalize_email("user_email"),
            "attended": holds(is_scheduled & has_started & ~is_no_show),
            "upcoming": holds(is_scheduled & ~has_started),
            "no_show": is_no_show,
        }
    )


def summarize_meetings(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Aggregate meetings to one row per email with all the fields that reports need.

    Includes the :func:`meeting_activity` columns plus the first booking (``bk``) and first attended
    consult (``md``) since the launch. Already summarized input is returned unchanged, so callers
    can pass a summary in place of raw meetings.
    """
    if "meeting_count" in meetings.columns:
        return meetings
    flag_aggs = (
        expr(f"bool_or({flag}) AS {flag}")
        for flag in ("attended", "upcoming", "no_show")
    )
    booked_at = when(since_launch(launch), col("created_at"))
    attended_at = when(
        col("attended") & since_launch(launch, "starts_at"), col("starts_at")
    )
    first_time_aggs = F.min(booked_at).alias("bk"), F.min(attended_at).alias("md")
    grouped_by_email = with_meeting_status(meetings, launch).groupBy("email")
    return grouped_by_email.agg(
        expr("count(*) AS meeting_count"), *flag_aggs, *first_time_aggs
    )


def meeting_activity(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Return the meeting count per email and whether each status flag is set on any meeting."""
    return summarize_meetings(meetings, launch).drop("bk", "md")


def planned_times(meetings: DataFrame) -> DataFrame:
    """Return each meeting's timestamps, independent of the ``as_of`` time.

    A meeting is upcoming until ``scheduled_at``, and attended once ``consult_at`` has passed.
    """
    scheduled_at = when(col("state") == SCHEDULED, col("starts_at"))
    return meetings.where("user_email IS NOT NULL").select(
        normalize_email("user_email").alias("email"),
        col("created_at").alias("booking_at"),
        when(col("user_no_show_at").isNull(), scheduled_at).alias("consult_at"),
        scheduled_at.alias("scheduled_at"),
    )


def meeting_times(meetings: DataFrame, launch: Launch) -> DataFrame:
    """Return each meeting's ``email``, ``booking_at`` and ``consult_at`` (null unless attended)."""
    attended_at = when(
        col("consult_at") < timestamp_lit(launch.as_of), col("consult_at")
    )
    return planned_times(meetings).select(
        "email", "booking_at", attended_at.alias("consult_at")
    )


def reschedule_chains(meetings: DataFrame) -> DataFrame:
    """Trace each meeting to its original booking, with the reschedule count and delay in hours.

    A reference to a nonexistent meeting ends the chain. Meetings that are in a cycle or lead into
    one have a null ``root_id``.
    """
    edges = meetings.selectExpr("id AS node", "rescheduled_from AS parent").dropna()
    node_roots = trace_to_roots(
        salted_join(edges, meetings.selectExpr("id AS parent"), ["parent"])
    )
    root_start_times = meetings.selectExpr("id AS root", "starts_at AS root_starts_at")
    rescheduled = salted_join(node_roots, root_start_times, ["root"], "left")
    original_start = expr("IF(node IS NULL, starts_at, root_starts_at)")
    return meetings.join(rescheduled, expr("id = node"), "left").select(
        expr("id AS meeting_id"),
        expr("IF(node IS NULL, id, root) AS root_id"),
        expr("IF(node IS NULL, 0, CAST(depth AS int)) AS depth"),
        elapsed(original_start, "starts_at", HOUR).alias("slip_hours"),
    )
