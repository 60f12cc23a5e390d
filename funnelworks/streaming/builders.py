"""Incremental builders for the daily run that read only new events and form responses."""

from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from funnelworks.dashboard.scope import Scope
from funnelworks.launch import Launch
from funnelworks.sources.tables import Sources
from funnelworks.streaming.counts import EventTrend, LeadBuckets


def make_incremental_builders(
    sources: Sources, store_path: str, launch: Launch, scope: Scope
) -> dict[str, Callable[[], DataFrame]]:
    """Create incremental traffic and leads builders to avoid daily scans of the largest tables.

    Each processes a stream's backlog, keeps its state under ``<store_path>/streams``, and returns
    the same metrics as a full scan. Both tables must be append-only, since a rewritten file would
    be reprocessed.

    Raises:
        ValueError: If the tables cannot be streamed or the stored state is incompatible. During a
            run, this would be mistaken for an outage and leave the metrics stale indefinitely.
    """
    if scope is Scope.PULLED:
        raise ValueError(
            "dashboards with pulled traffic have no events to read incrementally"
        )
    state_path = f"{store_path}/streams/{scope.value}"
    traffic_job = EventTrend(sources.spark, f"{state_path}/traffic", launch, scope.by)
    leads_job = LeadBuckets(sources.spark, f"{state_path}/leads", launch, scope.by)
    for table, job in {
        "product_events": traffic_job,
        "form_responses": leads_job,
    }.items():
        # An unreachable file system is an outage, which the builder will report.
        with suppress(Py4JJavaError):
            sources.streamable_path(table)
        job.claim_folder()

    def build_traffic() -> DataFrame:
        traffic_job.catch_up(scope.assign(sources.stream("product_events")))
        return scope.label(traffic_job.daily_traffic())

    def build_leads() -> DataFrame:
        leads_job.catch_up(scope.assign(sources.stream("form_responses")))
        return scope.label(leads_job.bucket_counts())

    return {"traffic": build_traffic, "leads": build_leads}
