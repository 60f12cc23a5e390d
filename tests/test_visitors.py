"""Tests for traffic, journey and attribution queries using handcrafted events."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

from funnelworks.definitions import definition
from funnelworks.plans import queries
from funnelworks.plans.journeys import FUNNEL_STEPS
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW, STEP_EVENTS
from tests.support.comparing import assert_rows_equal, collect_by_key, run_duckdb
from tests.support.rows import at, day, event, user

NOON = at("2026-08-01 12:00")
GOAL_EVENT = STEP_EVENTS["reg_completed"]


def after(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_form_views_count_both_event_names_and_site_visitors_include_all_flows(
    spark, tables
):
    view = event(1, FORM_VIEWS[0], NOON)
    events = [
        view,
        view,
        event(None, FORM_VIEWS[1], NOON, received_at="2026-09-01"),
        event(1, FORM_VIEWS[1].upper(), NOON),
        event(1, FORM_VIEWS[1], NOON, landing_source="classic_flow"),
        *(
            event(visitor, SITE_VIEW, NOON, landing_source=None)
            for visitor in (1, 1, 2, None)
        ),
    ]
    data_dir = tables(product_events=events)
    assert_rows_equal(queries.form_views_daily(spark, data_dir), [(NOON.date(), 2)])
    assert_rows_equal(queries.site_visitors_daily(spark, data_dir), [(NOON.date(), 2)])


def test_step_totals_count_each_visitor_once_per_day(spark, tables):
    events = [
        event(1, STEP_EVENTS["otp_sent"], after(minutes)) for minutes in (0, 1, 24 * 60)
    ]
    totals_df = queries.onboarding_step_totals(spark, tables(product_events=events))
    assert totals_df.count() == 6
    assert_rows_equal(totals_df.where("visitors > 0"), [("otp_sent", 2, 1)])


def test_local_day_traffic_uses_local_day_boundaries(spark, tables):
    timestamps = [
        "2026-07-19 21:59",
        "2026-07-19 22:00",
        "2027-01-05 22:59",
        "2027-01-05 23:00",
    ]
    data_dir = tables(product_events=[event(1, FORM_VIEWS[0], ts) for ts in timestamps])
    views_df = queries.local_day_traffic(spark, data_dir).where("op > 0")
    assert collect_by_key(views_df, "label", "op") == {"07-20": 1, "01-05": 1}


def test_rolling_window_drops_visitor_seven_days_after_last_visit(spark, tables):
    events = [
        event(1, SITE_VIEW, ts) for ts in ("2026-07-19", "2026-08-01", "2026-08-03")
    ]
    rolling_df = queries.rolling_site_visitors(spark, tables(product_events=events))
    visitors_by_day = collect_by_key(
        rolling_df.where("visitors_7d > 0"), "day", "visitors_7d"
    )
    assert visitors_by_day == {day(f"2026-08-0{n}"): 1 for n in range(1, 10)}


def test_session_ends_when_inactivity_exceeds_thirty_minutes(session, tables):
    events = [
        event(1, "second", NOON, event_id=2),
        event(1, None, NOON, event_id=1),
        *(event(1, "scroll", after(minute)) for minute in range(1, 11)),
        event(1, "last", after(40)),
        event(1, "alone", after(70) + timedelta(microseconds=1)),
        event(1, "untimed", None),
        event(None, "unknown", NOON),
    ]
    sessions_df = queries.visitor_sessions(session, tables(product_events=events * 2))
    assert_rows_equal(
        sessions_df.select("ended_at", "events", "entry_event", "exit_event"),
        [(after(40), 13, None, "last"), (events[-3]["ts"], 1, "alone", "alone")],
    )


def test_ordered_funnel_counts_only_first_attempt_within_24_hours(session, tables):
    step_offsets_by_visitor = {
        1: [[0], [-5, 0, 3], [2], [1, 4], [24 * 60]],
        2: [[0, 2000], [1], [2001], [2002], [2003]],
        3: [[], [0], [1], [2], [3]],
    }
    events = [
        event(visitor, event_names[-1], after(minute))
        for visitor, step_offsets in step_offsets_by_visitor.items()
        for event_names, offsets in zip(FUNNEL_STEPS, step_offsets)
        for minute in offsets
    ]
    assert_rows_equal(
        queries.ordered_step_funnel(session, tables(product_events=events * 2)),
        [(1, 2, None), (2, 2, 30.0), (3, 1, 120.0), (4, 1, 120.0), (5, 1, 86_160.0)],
    )


def test_attribution_uses_thirty_day_lookback_across_linked_visitors(session, tables):
    def make_touchpoint(visitor: int, ts: str, channel) -> dict:
        return event(visitor, SITE_VIEW, ts, props=json.dumps({"channel": channel}))

    events = [
        *(
            event(visitor, None, None, user_id=user_id)
            for visitor, user_id in [(7, 1), (8, 1), (8, 2)]
        ),
        make_touchpoint(7, "2026-07-02 09:59", "too early"),
        make_touchpoint(7, "2026-07-02 10:00", "search"),
        make_touchpoint(8, "2026-07-20 10:00", 5),
        make_touchpoint(8, "2026-08-01 10:00", "social"),
        make_touchpoint(8, "2026-08-01 10:01", "too late"),
    ]
    data_dir = tables(users=map(user, (1, 2, 3)), product_events=events * 3)
    assert_rows_equal(
        queries.signup_channel_attribution(session, data_dir),
        [(1, 2, "search", "social"), (2, 1, "social", "social"), (3, 0, None, None)],
    )


def test_completion_probabilities_match_python_reference(session, awkward):
    journeys = defaultdict(list)
    ordered_events_sql = f"FROM ({definition('launch_events')}) ORDER BY ts, event_id"
    for row in run_duckdb(awkward, ordered_events_sql).to_pylist():
        key = (row["segment"], row["visitor_id"])
        if None not in key and GOAL_EVENT not in journeys[key]:
            journeys[key].append(row["event_name"])

    transitions = defaultdict(Counter)
    for (segment, _), event_names in journeys.items():
        for event_name, next_event in zip(event_names, [*event_names[1:], None]):
            transitions[segment, event_name][segment, next_event] += 1
    probabilities = Counter()
    for _ in range(500):
        for state, counts in transitions.items():
            mean = (
                sum(probabilities[target] * n for target, n in counts.items())
                / counts.total()
            )
            probabilities[state] = 1.0 if state[1] == GOAL_EVENT else mean

    expected = [
        (*state, counts.total(), probabilities[state])
        for state, counts in transitions.items()
    ]
    assert_rows_equal(queries.journey_completion_chance(session, awkward), expected)
