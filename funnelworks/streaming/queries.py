"""Entry points that run each streaming job over the available source files and return its result.

When rerun with the same ``store``, a job ingests only the files added since its last run. Without a
``store``, it starts with empty state in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.dashboard.refresh import refresh
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.store import DashboardStore
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.runtime import new_scratch_path
from funnelworks.sources.tables import Sources
from funnelworks.streaming.builders import make_incremental_builders
from funnelworks.streaming.campaigns import CampaignTotals
from funnelworks.streaming.codes import CodeVerification
from funnelworks.streaming.counts import EventTrend, LeadBuckets
from funnelworks.streaming.landing import land_new_arrivals
from funnelworks.streaming.people import FirstMeetingCounts, TrialMembers
from funnelworks.streaming.subscriptions import SubscriptionHistory


def stream_landing_refresh(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Append each source's new records to the landing tables and run the daily refresh on them."""
    store = store or new_scratch_path(spark, "landing")
    landing_tables = land_new_arrivals(Sources(spark, folder), f"{store}/tables")
    dashboard_store = DashboardStore(
        spark, f"{store}/dashboards", history=landing_tables
    )
    return refresh(landing_tables, dashboard_store, launch).values().drop("segment")


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Run the daily refresh from running counts, reading each event and response only once."""
    sources = Sources(spark, folder)
    store = store or new_scratch_path(spark, "dashboards")
    builders = make_incremental_builders(sources, store, launch, Scope.OVERALL)
    dashboard_store = DashboardStore(spark, store, history=sources)
    return (
        refresh(sources, dashboard_store, launch, stand_ins=builders)
        .values()
        .drop("segment")
    )


def stream_event_trend(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Update daily form views, site visitors and step visitors, including late-arriving events."""
    job = EventTrend(spark, store or new_scratch_path(spark, "event-trend"), launch)
    return job.catch_up(Sources(spark, folder).stream("product_events"))


def stream_lead_buckets(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Classify incoming form responses and update the daily counts per eligibility bucket."""
    job = LeadBuckets(spark, store or new_scratch_path(spark, "lead-buckets"), launch)
    return job.catch_up(Sources(spark, folder).stream("form_responses"))


def stream_first_meetings(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Update daily counts of first bookings and first attended consults as meetings arrive."""
    sources = Sources(spark, folder)
    job = FirstMeetingCounts(
        spark, store or new_scratch_path(spark, "first-meetings"), sources.users, launch
    )
    return job.catch_up(sources.stream("meetings"))


def stream_trial_members(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Maintain the trial members and their buckets from streams of subscriptions and meetings."""
    sources = Sources(spark, folder)
    job = TrialMembers(
        spark, store or new_scratch_path(spark, "trial-members"), sources.users, launch
    )
    return job.catch_up(sources.stream("subscriptions"), sources.stream("meetings"))


def stream_otp_verification(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Match each one-time code to its verification; codes not verified in time stay unmatched."""
    job = CodeVerification(spark, store or new_scratch_path(spark, "code-verification"))
    return job.catch_up(Sources(spark, folder).stream("product_events"))


def stream_campaign_totals(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Update campaign totals from incoming API responses, ignoring invalid or stale ones."""
    sources = Sources(spark, folder)
    job = CampaignTotals(
        spark, store or new_scratch_path(spark, "campaign-totals"), sources.campaigns
    )
    return job.catch_up(sources.stream("api_pulls"))


def stream_subscription_history(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Update each subscription's active and cancelled periods as billing changes arrive."""
    job = SubscriptionHistory(
        spark, store or new_scratch_path(spark, "subscription-history")
    )
    return job.catch_up(Sources(spark, folder).stream("subscription_changes"))
