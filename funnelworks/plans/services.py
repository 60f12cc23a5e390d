"""Per-dashboard metrics from external services, and outages of those services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, max_by, struct, when

from funnelworks.functions.times import HOUR, elapsed
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import latest_per_key
from funnelworks.operators.skew import profile_keys
from funnelworks.operators.timelines import NearestValue, with_window_measures
from funnelworks.plans.traffic import MEASURES
from funnelworks.sources.pulls import (
    PULL_ORDER,
    read_event_series,
    read_form_opens,
    validate_pulls,
)

EVENT_SERIES_KEY = ("day", "segment", "event_name")

# Columns that identify a request. Pulls with the same key are repeats of the same request.
_REQUEST_KEY = ("segment", "endpoint", "campaign_id", "event_name")


def form_opens(pulls: DataFrame) -> DataFrame:
    """Return each dashboard's ``opened`` count from its latest valid form summary.

    The count is cumulative, so it is never summed across pulls. It is flagged ``stale`` if a later
    pull failed, and is null if every pull failed.
    """
    failed = col("opened").isNull()
    latest = (
        read_form_opens(pulls)
        .groupBy("segment")
        .agg(
            F.max(when(~failed, struct(*PULL_ORDER, "opened"))).alias("usable"),
            max_by(failed, struct(*PULL_ORDER)).alias("stale"),
        )
    )
    return latest.select(
        "segment", "usable.pull_id", "usable.fetched_at", "usable.opened", "stale"
    )


def newest_event_counts(series: DataFrame) -> DataFrame:
    """Return the event service's latest count for each dashboard, event and day."""
    return latest_per_key(series, EVENT_SERIES_KEY, PULL_ORDER)


def pulled_traffic(pulls: DataFrame, launch: Launch) -> DataFrame:
    """Return each dashboard's daily traffic measures as reported by the event service.

    Used for dashboards whose raw events are unavailable. Counts for the two form page view event
    names are summed, and a measure is null on days for which no pull reports it.
    """
    event_name = col("event_name")
    is_measured = event_name.isin(
        [event for measure in MEASURES.values() for event in measure.events]
    )
    in_range = col("day").between(launch.start, launch.today)
    series = read_event_series(pulls).where(is_measured & in_range)
    measures = (
        F.sum(when(event_name.isin(*measure.events), col("n"))).alias(label)
        for label, measure in MEASURES.items()
    )
    return newest_event_counts(series).groupBy("segment", "day").agg(*measures)


def pull_outages(pulls: DataFrame) -> DataFrame:
    """Return each run of consecutive failed pulls per request, with its recovery time, if any."""
    request = {"request": struct(*_REQUEST_KEY)}
    validated = validate_pulls(pulls).withColumns(request)
    successful_pull = when(col("outcome") == "ok", struct(*PULL_ORDER)).alias("good")
    failures = with_window_measures(
        validated.select(
            "request", *PULL_ORDER, "outcome", "retryable", successful_pull
        ),
        ["request"],
        PULL_ORDER,
        {"recovery": NearestValue("good", after=True)},
        profile_keys(pulls.withColumns(request), ["request"]),
    ).where("good IS NULL")

    outages = failures.groupBy("request", "recovery").agg(
        F.min(struct(*PULL_ORDER, "outcome")).alias("first"),
        count("*").alias("failures"),
        bool_and("retryable").alias("all_retryable"),
    )
    return outages.select(
        col("first.pull_id").alias("first_pull_id"),
        "request.*",
        col("first.fetched_at").alias("started_at"),
        col("first.outcome").alias("first_outcome"),
        "failures",
        "all_retryable",
        col("recovery.fetched_at").alias("recovered_at"),
        elapsed("first.fetched_at", "recovery.fetched_at", HOUR).alias("hours"),
    )
