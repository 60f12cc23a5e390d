"""Traffic metrics from event service API responses, for dashboards without raw events.

Responses are grouped into three feeds: the six onboarding steps, form views and site visitors. A
feed is healthy for a dashboard only if each of its event names has a successful pull; otherwise its
metrics retain their previous values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    lead,
    lit,
    size,
    when,
)

from funnelworks.operators.aggregates import add_up
from funnelworks.operators.frames import explode_records
from funnelworks.plans.traffic import PAGE_MEASURES, STEP_EVENTS
from funnelworks.sources.pulls import validate_pulls

FEED_EVENTS = {
    "steps": list(STEP_EVENTS.values()),
    **{name: list(measure.events) for name, measure in PAGE_MEASURES.items()},
}


def filter_event_pulls(pulls: DataFrame) -> DataFrame:
    """Return the pulls from the event service, regardless of outcome."""
    return pulls.where("endpoint = 'event_series'")


def compute_feed_health(pulls: DataFrame) -> DataFrame:
    """Count event names with no successful pull as ``missing``, per dashboard and ``feed``."""
    is_feed_event = col("event_name").isin(
        [name for names in FEED_EVENTS.values() for name in names]
    )
    successful_events = collect_set(
        when(is_feed_event & (col("outcome") == "ok"), col("event_name"))
    )
    events_by_segment = (
        validate_pulls(filter_event_pulls(pulls))
        .groupBy("segment")
        .agg(successful_events.alias("good"))
    )
    records = (
        {"feed": feed, "missing": size(array_except(lit(names), "good"))}
        for feed, names in FEED_EVENTS.items()
    )
    return explode_records(events_by_segment, ["segment"], records)


def get_pulled_step_totals(traffic: DataFrame, feed_health: DataFrame) -> DataFrame:
    """Return step totals per dashboard. Treat them as unknown where ``failed`` is above 0."""
    failures = feed_health.where("feed = 'steps'").selectExpr(
        "segment", "missing AS failed"
    )
    return add_up([traffic.select("segment", *STEP_EVENTS), failures], ["segment"])


def get_pulled_page_traffic(traffic: DataFrame, feed_health: DataFrame) -> DataFrame:
    """Return daily form views and site visitors.

    Gaps within a healthy feed's date range are filled with 0; values outside it are null.
    """
    feed_keys = ["segment", "feed"]
    counts = (
        traffic.unpivot(["segment", "day"], list(PAGE_MEASURES), "feed", "n")
        .where("n IS NOT NULL")
        .join(feed_health.where("missing = 0"), feed_keys, "left_semi")
    )
    fill_end_date = coalesce(
        lead("day").over(Window.partitionBy(*feed_keys).orderBy("day")) - 1, "day"
    )
    expanded_df = counts.withColumn("until", fill_end_date).selectExpr(
        *feed_keys, "n", "posexplode(sequence(day, until)) AS (days_since, day)"
    )
    measure_exprs = (
        f"IF(feed = '{name}', IF(days_since = 0, n, 0), NULL) AS {name}"
        for name in PAGE_MEASURES
    )
    return expanded_df.selectExpr("segment", "day", *measure_exprs)
