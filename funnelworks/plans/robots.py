"""Detect bots (probes and crawlers) using fixed thresholds on each visitor's own activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    least,
    lit,
    to_date,
    unix_date,
)

from funnelworks.functions.numbers import percent
from funnelworks.functions.rules import first_match
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, distinct_counts
from funnelworks.plans.population import in_flow
from funnelworks.plans.traffic import (
    FORM_VIEWS,
    PAGE_MEASURES,
    SITE_VIEW,
    filter_events,
)

# Upper bounds for a human signing up: events per day, and active days in any four-week window.
MAX_DAILY_EVENTS = 100
MAX_ACTIVE_DAYS = 20
PERIOD_DAYS = 28


def visitor_days(events: DataFrame, launch: Launch) -> DataFrame:
    """Compute ``op`` and ``web`` per visitor and day, with an ``is_robot`` flag.

    A visitor who exceeds either threshold at any point since launch is flagged on all their days.
    Events with a null ``visitor_id`` are grouped into one row per day and are never flagged.
    """
    event_name = col("event_name")
    has_visitor_id = col("visitor_id").isNotNull()
    measure_rules = {
        "op": event_name.isin(*FORM_VIEWS) & in_flow(launch),
        "site": (event_name == SITE_VIEW) & has_visitor_id,
    }
    labeled_events = filter_events(events, launch).select(
        "visitor_id",
        to_date("ts").alias("day"),
        first_match(measure_rules, "other").alias("measure"),
        col("event_id").alias("identity"),
    )
    visitor_window = Window.partitionBy("visitor_id")
    rolling_window = visitor_window.orderBy(unix_date("day")).rangeBetween(
        1 - PERIOD_DAYS, 0
    )
    exceeds_threshold = expr(
        f"op + site + other > {MAX_DAILY_EVENTS} OR active > {MAX_ACTIVE_DAYS}"
    )
    is_robot = has_visitor_id & bool_or(exceeds_threshold).over(visitor_window)
    return (
        distinct_counts(
            labeled_events, [*measure_rules, "other"], ["visitor_id", "day"]
        )
        .withColumn("active", count("*").over(rolling_window))
        .withColumns({"web": least("site", lit(1)), "is_robot": is_robot})
        .select("visitor_id", "day", *PAGE_MEASURES, "is_robot")
    )


def robot_traffic(events: DataFrame, launch: Launch) -> DataFrame:
    """Count daily form views and site visitors, and the portion of each attributed to bots."""
    counts = visitor_days(events, launch).where("op + web > 0")
    robot_exprs = (f"IF(is_robot, {name}, 0) AS robot_{name}" for name in PAGE_MEASURES)
    daily_totals = add_up(
        [counts.selectExpr("day", *PAGE_MEASURES, *robot_exprs)], ["day"]
    )
    return daily_totals.withColumn("robot_op_pct", percent("robot_op", "op"))
