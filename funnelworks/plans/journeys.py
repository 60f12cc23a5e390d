"""Visitor journey analysis: sessionization, step transitions and the ordered funnel."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lag,
    lead,
    struct,
    when,
)

from funnelworks.functions.rules import any_of, holds
from funnelworks.functions.times import (
    MICROSECOND,
    SECOND,
    interval_lit,
    time_bucket,
    elapsed_whole_units,
)
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.frames import df_from_values
from funnelworks.operators.markov import compute_absorption_probabilities
from funnelworks.operators.quantiles import exact_medians
from funnelworks.operators.skew import reduce_hot_keys
from funnelworks.operators.timelines import (
    PrecedingSum,
    NearestValue,
    with_window_measures,
    deduplicate_ties,
)
from funnelworks.plans.traffic import FORM_VIEWS, STEP_EVENTS, filter_events
from funnelworks.runtime import materialize

EVENT_ORDER = ("ts", "event_id")
SESSION_GAP = timedelta(minutes=30)

# The one-time code step is excluded from the ordered funnel, since some sign-ins skip it.
FUNNEL_STEPS = (
    FORM_VIEWS,
    (STEP_EVENTS["reg_started"],),
    (STEP_EVENTS["reg_completed"],),
    (STEP_EVENTS["name_started"],),
    (STEP_EVENTS["name_completed"],),
)
FUNNEL_WINDOW = timedelta(hours=24)
_PRUNING_INTERVAL = timedelta(minutes=10)


def visitor_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each visitor's events into sessions, with their entry and exit events.

    A session ends after more than ``gap`` of inactivity. Events are shuffled and sorted once. Only
    each session's first and last events are then kept, and a running total gives the event count.
    """
    valid_events = events.where("visitor_id IS NOT NULL AND ts IS NOT NULL")
    weighted = valid_events.selectExpr(
        "visitor_id", *EVENT_ORDER, "event_name", "1L AS weight"
    )
    compacted = reduce_hot_keys(
        weighted, ["visitor_id"], partial(_keep_bucket_endpoints, width=gap)
    )

    ts = col("ts")
    visitor_window = Window.partitionBy("visitor_id").orderBy(*EVENT_ORDER)
    session_cols = {
        "is_entry": ~holds(ts <= lag(ts).over(visitor_window) + interval_lit(gap)),
        "is_exit": ~holds(lead(ts).over(visitor_window) <= ts + interval_lit(gap)),
        "so_far": F.sum("weight").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    event = struct("ts", "event_name", "so_far")
    exit_event = when(col("is_exit"), event).otherwise(lead(event).over(visitor_window))
    return (
        deduplicate_ties(compacted, ["visitor_id"], EVENT_ORDER)
        .withColumns(session_cols)
        .where("is_entry OR is_exit")
        .withColumn("exit", exit_event)
        .where("is_entry")
        .selectExpr(
            "visitor_id",
            "ts AS started_at",
            "exit.ts AS ended_at",
            "exit.so_far - so_far + weight AS events",
            "event_name AS entry_event",
            "exit.event_name AS exit_event",
        )
    )


def step_transitions(events: DataFrame, launch: Launch) -> DataFrame:
    """Count transitions and distinct visitors per event pair. A null ``to_event`` marks an exit."""
    transitions = with_window_measures(
        _select_step_events(events, launch, ["visitor_id"]),
        ["visitor_id"],
        EVENT_ORDER,
        {"to_event": NearestValue("event_name", after=True)},
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        transitions.groupBy(col("event_name").alias("from_event"), "to_event")
        .agg(
            count("*").alias("transitions"),
            count_distinct("visitor_id").alias("visitors"),
        )
        .withColumn("share", col("transitions") / outgoing_total)
    )


def completion_probability(
    events: DataFrame, launch: Launch, goal: str = STEP_EVENTS["reg_completed"]
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each event in a segment's Markov chain.

    A journey consists of a visitor's events in one segment, up to their first goal event.
    """
    keys = ["visitor_id", "segment"]
    steps = with_window_measures(
        _select_step_events(events, launch, keys).withColumn(
            "goals", (col("event_name") == goal).cast("int")
        ),
        keys,
        EVENT_ORDER,
        {
            "earlier_goals": PrecedingSum("goals"),
            "next": NearestValue("event_name", after=True),
        },
    )
    transition_counts = (
        steps.where("earlier_goals = 0")
        .selectExpr(
            "segment", "event_name AS state", "IF(goals = 0, next, NULL) AS next_state"
        )
        .groupBy("segment", "state", "next_state")
        .agg(count("*").alias("n"))
    )
    return compute_absorption_probabilities(
        transition_counts, "segment", goal
    ).withColumnRenamed("state", "event_name")


def ordered_funnel(
    events: DataFrame,
    launch: Launch,
    steps: Sequence[Sequence[str]] = FUNNEL_STEPS,
    conversion_window: timedelta = FUNNEL_WINDOW,
) -> DataFrame:
    """Count the visitors who reach the ``steps`` in order, with exact median times between steps.

    Each step is a list of event names. The conversion window starts at a visitor's earliest
    first-step event, and visitors cannot re-enter the funnel.
    """
    positions = range(1, len(steps) + 1)
    position = coalesce(
        *(when(col("event_name").isin(*steps[p - 1]), p) for p in positions)
    )
    step_events = (
        filter_events(
            events, launch, [name for step in steps for name in step], flow_only=True
        )
        .where("visitor_id IS NOT NULL")
        .select("visitor_id", "ts", position.alias("position"))
    )
    step_events = reduce_hot_keys(
        step_events, ["visitor_id"], partial(_prune_funnel_events, positions=positions)
    )

    step_events = deduplicate_ties(step_events, ["visitor_id"], ["ts", "position"])
    visitor_window = Window.partitionBy("visitor_id")
    for p in positions:
        lower_bound_col = f"at_{p - 1}" if p > 1 else "ts"
        step_events = step_events.withColumn(
            f"at_{p}", _first_step_time(p, lower_bound_col, visitor_window)
        )
    step_times = array(*(f"at_{p}" for p in positions))
    step_ts = get(step_times, col("position") - 1)
    prev_step_ts = get(step_times, col("position") - 2)
    reaches_step = (col("ts") == step_ts) & (
        col("ts") <= col("at_1") + interval_lit(conversion_window)
    )
    wait_micros = elapsed_whole_units(prev_step_ts, "ts", MICROSECOND).alias("wait")
    reached_steps = materialize(
        step_events.where(reaches_step).select("position", wait_micros)
    )

    all_positions = df_from_values(events.sparkSession, "position", positions)
    counts = add_up(
        [all_positions, reached_steps.selectExpr("position", "1 AS visitors")],
        ["position"],
    )
    medians = exact_medians(reached_steps, "position", positions, "wait")
    median_seconds = (col("median") / (SECOND / MICROSECOND)).alias("median_seconds")
    return counts.join(medians, "position", "left").select(
        "position", "visitors", median_seconds
    )


def _select_step_events(
    events: DataFrame, launch: Launch, keys: Sequence[str]
) -> DataFrame:
    return (
        filter_events(events, launch).select(*keys, *EVENT_ORDER, "event_name").dropna()
    )


def _keep_bucket_endpoints(events: DataFrame, width: timedelta) -> DataFrame:
    """Compact a hot key (such as a bot) to at most two events per time bucket, preserving sessions.

    Events in a bucket as wide as the session gap always belong to one session, so the first
    event's ``weight`` can account for every event in the bucket except the last.
    """
    event = struct(*EVENT_ORDER, "event_name")
    buckets = (
        events.distinct()
        .groupBy(time_bucket("ts", width), "visitor_id")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("n"),
        )
    )
    endpoints = buckets.selectExpr(
        "visitor_id", "stack(2, first, n - 1, last, 1L) AS (event, weight)"
    )
    return endpoints.where("weight > 0").select("visitor_id", "event.*", "weight")


def _first_step_time(position: int, lower_bound_col: str, window: WindowSpec) -> Column:
    is_candidate = (col("position") == position) & (col("ts") >= col(lower_bound_col))
    return F.min(when(is_candidate, col("ts"))).over(window)


def _prune_funnel_events(passes: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop events that cannot affect the funnel, so a hot key (such as a bot) fits in one task.

    Within a time bucket, an event can only advance the funnel if it is the first for its step, or
    the first at or after a candidate for the previous step. This leaves at most ``p`` events for
    position ``p`` per visitor and bucket without changing the result.
    """
    bucket_window = Window.partitionBy("slot", "visitor_id")
    bucketed_events = passes.distinct().withColumn(
        "slot", time_bucket("ts", _PRUNING_INTERVAL)
    )
    candidates, keep_conditions = {}, []
    for p in positions:
        lower_bounds = ["ts", *candidates]
        candidates = {
            f"_{p}_{i}": _first_step_time(p, bound, bucket_window)
            for i, bound in enumerate(lower_bounds)
        }
        bucketed_events = bucketed_events.withColumns(candidates)
        keep_conditions.append(
            (col("position") == p) & col("ts").isin(*map(col, candidates))
        )
    return bucketed_events.where(any_of(keep_conditions)).select(*passes.columns)
