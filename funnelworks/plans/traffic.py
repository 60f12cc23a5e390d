"""Event counts and unique visitors from the raw event log.

Events are counted by event time, however late they arrive, and are deduplicated.
Before any window partitioned by visitor, events are reduced to one row per visitor and period.
This limits skew from bots, whose row count is bounded by the number of periods.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from funnelworks.functions.rules import first_match
from funnelworks.functions.times import (
    DAY,
    UNITS,
    in_date_range,
    day_label,
    first_day_of,
    timestamp_lit,
    local_day,
    period_start,
)
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, distinct_counts
from funnelworks.operators.frames import explode_records, union_all
from funnelworks.operators.series import count_active_spans_by_day, fill_calendar
from funnelworks.plans.population import in_flow
from funnelworks.sources.documents import may_contain_string, with_parsed_json

# Tracked event names. The form page view event was renamed, so both names are counted.
SITE_VIEW = "Landing view"
FORM_VIEWS = ("Lead form page view", "lead form page view")
STEP_EVENTS = {
    "reg_started": "web registration started",
    "otp_sent": "web otp sent",
    "otp_verified": "web otp verified",
    "reg_completed": "web registration completed",
    "name_started": "name collection on web started",
    "name_completed": "name collection on web completed",
}


@dataclass(frozen=True)
class Measure:
    """A daily metric over ``events``: distinct visitors if ``unique``, else distinct events."""

    events: Sequence[str]
    unique: bool = True
    flow_only: bool = True


# Site views are not tagged with a flow, so site visitors are counted site-wide.
PAGE_MEASURES = {
    "op": Measure(FORM_VIEWS, unique=False),
    "web": Measure([SITE_VIEW], flow_only=False),
}
STEP_MEASURES = {step: Measure([event]) for step, event in STEP_EVENTS.items()}
MEASURES = PAGE_MEASURES | STEP_MEASURES

ROLLING_DAYS = (7, 28)


def filter_events(
    events: DataFrame,
    launch: Launch,
    names: Sequence[str] | None = None,
    flow_only: bool = False,
) -> DataFrame:
    """Filter events from launch through today by ``names`` (default: any non-null name)."""
    name_filter = (
        col("event_name").isNotNull()
        if names is None
        else col("event_name").isin(*names)
    )
    filtered = events.where(
        name_filter & in_date_range("ts", launch.start, launch.today)
    )
    return filtered.where(in_flow(launch)) if flow_only else filtered


def with_properties(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract top-level string fields of the ``props`` JSON as columns, null where missing."""
    schema = ", ".join(f"`{name}` string" for name in names)
    parsed = with_parsed_json(events, "_props", col("props"), schema)
    return parsed.select(*events.columns, "_props.*")


def select_measure_events(
    events: DataFrame,
    launch: Launch,
    measures: Mapping[str, Measure] = MEASURES,
    by: Sequence[str] = (),
    local: bool = False,
) -> DataFrame:
    """Return the ``day``, ``measure`` and ``identity`` (visitor or event ID) of measured events.

    An event name may belong to only one measure. Days are in UTC, or in the launch's time zone if
    ``local`` is set.
    """
    if local:
        day = local_day("ts", launch.time_zone)
        in_outer_range = in_date_range("ts", launch.start - DAY, launch.today + DAY)
        in_inner_range = in_date_range("ts", launch.start + DAY, launch.today - DAY)
        in_range = in_outer_range & (
            in_inner_range | day.between(launch.start, launch.today)
        )
    else:
        day = to_date("ts")
        in_range = in_date_range("ts", launch.start, launch.today)

    event_name = col("event_name")
    rules = {}
    measured_names = []
    event_count_names = []
    for label, measure in measures.items():
        name_filter = event_name.isin(*measure.events)
        rules[label] = (
            name_filter & in_flow(launch) if measure.flow_only else name_filter
        )
        measured_names += measure.events
        event_count_names += [] if measure.unique else measure.events
    identity = when(event_name.isin(event_count_names), col("event_id")).otherwise(
        col("visitor_id")
    )

    measure_events = events.where(event_name.isin(measured_names) & in_range).select(
        *by,
        day.alias("day"),
        first_match(rules).alias("measure"),
        identity.alias("identity"),
    )
    return measure_events.where("measure IS NOT NULL AND identity IS NOT NULL")


def daily_traffic(
    events: DataFrame,
    launch: Launch,
    measures: Mapping[str, Measure] = MEASURES,
    by: Sequence[str] = (),
    local: bool = False,
    assign: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute daily counts in one scan, with a column per measure. All-zero days are omitted.

    If an event belongs to several groups, ``assign`` expands it to one row per group.
    """
    measure_events = select_measure_events(events, launch, measures, by, local)
    return distinct_counts(assign(measure_events), measures, [*by, "day"])


def local_day_traffic(events: DataFrame, launch: Launch) -> DataFrame:
    """Count form views and site visitors for every local calendar day, with a chart ``label``."""
    counts = daily_traffic(events, launch, PAGE_MEASURES, local=True)
    days = fill_calendar([counts], launch.start, launch.today)
    return days.select("day", day_label("day").alias("label"), *PAGE_MEASURES)


def step_totals(events: DataFrame, launch: Launch, by: Sequence[str] = ()) -> DataFrame:
    """Return each step's summed daily uniques (the published total) and distinct ``visitors``."""
    step_events = select_measure_events(events, launch, STEP_MEASURES, by).distinct()
    per_visitor = step_events.groupBy(*by, "measure", "identity").agg(
        count("*").alias("days")
    )

    def aggregate_step(step: str) -> Column:
        days = when(col("measure") == step, col("days"))
        return struct(
            lit(step).alias("step"),
            zeroifnull(F.sum(days)).alias("visitor_days"),
            count(days).alias("visitors"),
        )

    groups = per_visitor.groupBy(*by).agg(
        array(*map(aggregate_step, STEP_MEASURES)).alias("steps")
    )
    return groups.select(*by, inline("steps"))


def daily_event_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct ``events`` and ``visitors`` per day and event name."""
    keys = ["day", "event_name", *by]
    id_columns = [col("event_id").alias("events"), col("visitor_id").alias("visitors")]
    dated_events = events.withColumn("day", to_date("ts"))
    unpivoted = dated_events.unpivot(keys, id_columns, "measure", "identity")
    return distinct_counts(unpivoted, ["events", "visitors"], keys)


def property_segmentation(
    events: DataFrame, filters: Mapping[str, str], breakdown: str
) -> DataFrame:
    """Count daily events whose JSON properties match ``filters``, by the ``breakdown`` property."""
    for value in filters.values():
        events = events.where(may_contain_string(col("props"), value))
    matching = with_properties(events, list(dict.fromkeys([*filters, breakdown])))
    for name, value in filters.items():
        matching = matching.where(col(f"`{name}`") == value)
    return daily_event_counts(matching, [f"`{breakdown}`"])


def event_segmentation(
    events: DataFrame, units: Sequence[str] = UNITS, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct ``events`` and ``visitors`` exactly, per event name, time unit and period.

    A visitor is counted in their first active hour of each period. This lets all units share the
    same hourly rows, whereas a distinct count per unit would require one shuffle each.
    """
    series_keys = [*by, "event_name"]
    keys = [*series_keys, "hour"]
    events_with_hour = events.withColumn("hour", period_start("hour", "ts"))
    measure_events = events_with_hour.selectExpr(
        *keys, "'events' AS measure", "event_id AS identity"
    )

    visits = (
        events_with_hour.select("visitor_id", *keys)
        .where("visitor_id IS NOT NULL")
        .distinct()
    )
    prev_hour = lag("hour").over(
        Window.partitionBy("visitor_id", *series_keys).orderBy("hour")
    )
    is_new = {
        u: ~period_start(u, "hour").eqNullSafe(period_start(u, "earlier"))
        for u in units
    }
    grouped_visits = visits.withColumn("earlier", prev_hour).groupBy(*keys)
    hourly_counts = [
        distinct_counts(measure_events, ["events"], keys),
        grouped_visits.agg(
            *(count_if(is_new[unit]).alias(f"new_in_{unit}") for unit in units)
        ),
    ]

    periods = (
        {
            "unit": u,
            "period_start": period_start(u, "hour"),
            "visitors": col(f"new_in_{u}"),
        }
        for u in units
    )
    partial_counts = explode_records(
        union_all(hourly_counts), [*series_keys, "events"], periods
    )
    return add_up([partial_counts], ["unit", *series_keys, "period_start"])


def rolling_visitors(
    events: DataFrame, launch: Launch, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Compute exact unique site visitors for each day, over rolling windows and since launch.

    Each visit opens an interval that ends at window expiry or the visitor's next visit, whichever
    comes first, so a visitor is never counted twice.
    """
    visits = select_measure_events(events, launch, {"web": MEASURES["web"]}).distinct()
    next_visit = lead("day").over(Window.partitionBy("identity").orderBy("day"))
    ends = {
        f"visitors_{days}d": least("next_visit", date_add("day", days))
        for days in window_days
    }
    ends["visitors_to_date"] = col("next_visit")
    spans = explode_records(
        visits.withColumn("next_visit", next_visit),
        [],
        (
            {"measure": name, "since": col("day"), "until": end}
            for name, end in ends.items()
        ),
    )
    return count_active_spans_by_day(spans, list(ends), launch.start, launch.today)


def weekly_retention(events: DataFrame, launch: Launch) -> DataFrame:
    """Count weekly ``active`` visitors for each cohort, defined by the week first seen."""
    visits = events.where(
        col("visitor_id").isNotNull() & (col("ts") < timestamp_lit(launch.as_of))
    )
    return (
        visits.select("visitor_id", first_day_of("week", "ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("share", expr("active / cohort_size"))
    )
