"""Entry points for running ingestion jobs on a directory of source tables.

``store`` is the directory where a job persists its tables. If omitted, the job creates new tables
in the cluster's shared scratch directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from funnelworks.ingest import replies
from funnelworks.ingest.events import DailyEventCounts, EventLog, is_late
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.plans.leads import QUALIFIED
from funnelworks.plans.services import form_opens
from funnelworks.plans.traffic import filter_events
from funnelworks.runtime import new_scratch_path
from funnelworks.sources.pulls import read_campaign_series
from funnelworks.sources.responses import with_fields
from funnelworks.sources.tables import Sources


def api_pull_validation(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Validate stored API responses, quarantine invalid ones, and flag those that are retryable."""
    pulls = Sources(spark, folder).api_pulls
    validated = replies.validate_and_quarantine_pulls(
        pulls, store or new_scratch_path(spark, "pulls")
    )
    return validated.select("pull_id", "endpoint", "outcome", "retryable", "error")


def form_insights_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dashboard's form opens from the form service's latest parseable summary."""
    return form_opens(Sources(spark, folder).api_pulls)


def form_pages_ingest(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Load the form service's pages into a table of nested responses and summarize each row."""
    pulls = Sources(spark, folder).api_pulls
    responses = replies.load_form_pages(
        pulls, store or new_scratch_path(spark, "form-pages"), launch
    )
    count_exprs = (
        _array_size_or_zero("answers", "answer_count"),
        _array_size_or_zero("variables", "variable_count"),
    )
    return responses.select(
        "pull_id", "item_index", "token", "submitted_at", "day", *count_exprs
    )


def form_responses_upsert(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert pulled form pages into the stored responses and report the merge action per token."""
    sources = Sources(spark, folder)
    store = store or new_scratch_path(spark, "form-responses")
    merged = replies.upsert_form_responses(
        sources.form_responses, sources.api_pulls, store
    )
    answer_count = _array_size_or_zero("answers", "answer_count")
    return with_fields(merged, {"qualified": QUALIFIED}).select(
        "token", "action", "submitted_at", "segment", answer_count, "qualified"
    )


def event_series_ingest(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Flatten and upsert the event service's daily counts. Newer pulls take precedence."""
    pulls = Sources(spark, folder).api_pulls
    return replies.upsert_event_series(
        pulls, store or new_scratch_path(spark, "event-series")
    )


def campaign_series_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the campaign service's positional arrays into one row per pull, series and day."""
    return read_campaign_series(Sources(spark, folder).api_pulls)


def campaign_history_upsert(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert overlapping 45-day pulls into a persistent daily history per campaign."""
    pulls = Sources(spark, folder).api_pulls
    return replies.upsert_campaign_history(
        pulls, store or new_scratch_path(spark, "campaign-history")
    )


def product_events_load(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load deduplicated events into a day-partitioned table; count loaded and rejected rows."""
    event_log = EventLog(spark, store or new_scratch_path(spark, "event-log"))
    event_log.load(Sources(spark, folder).product_events)
    return event_log.summary()


def late_event_restatement(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Publish daily counts from on-time events, restate for late ones, and return the changes."""
    events = filter_events(Sources(spark, folder).product_events, launch)
    counts = DailyEventCounts(
        spark, store or new_scratch_path(spark, "daily-event-counts")
    )
    counts.publish(events.where(~is_late()))
    initial_version = counts.table.version
    counts.restate(events.where(is_late()), events)
    return counts.changes_since(initial_version)


def _array_size_or_zero(array_col: str, name: str) -> Column:
    return coalesce(array_size(array_col), lit(0)).alias(name)
