"""Entry points that run each report against a folder of source tables.

``store`` is the path of the table that a job persists. If it is omitted, the job creates a new
table in the cluster's shared scratch directory.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelworks.functions.times import UNITS
from funnelworks.launch import DEFAULT_LAUNCH, OVERALL, Launch
from funnelworks.plans import (
    accounts,
    attribution,
    audiences,
    audits,
    billing,
    campaigns,
    comparisons,
    consults,
    journeys,
    leads,
    meetings,
    milestones,
    population,
    recovery,
    refills,
    robots,
    segmentation,
    services,
    sketches,
    traffic,
    trials,
)
from funnelworks.runtime import new_scratch_path
from funnelworks.sources.arrivals import new_arrivals
from funnelworks.sources.responses import decode_fields
from funnelworks.sources.schemas import DATABASE_TABLES, FACT_TABLES
from funnelworks.sources.stored import StoredTable
from funnelworks.sources.tables import TableSource, Sources

# Trials and consults


def trial_cohort(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count trial members by status: seen by a doctor, scheduled, stuck (by reason) or churned."""
    return trials.trial_cohort(_members(Sources(spark, folder), launch))


def trial_cohort_members(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return each trial cohort member with their latest trial and lifecycle bucket."""
    members = _members(Sources(spark, folder), launch)
    return members.select(
        "email", "subscription_id", "user_id", "active", "bucket", "stuck_reason"
    )


def trial_cohort_by_segment(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the trial cohort breakdown per segment. An email in two segments counts in both."""
    tables = Sources(spark, folder)
    return trials.trial_cohort_per_group(
        tables.users, tables.subscriptions, tables.meetings, launch, ["segment"]
    )


def trial_cohort_backfill(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Backfill the trial cohort breakdown as of each morning since launch."""
    tables = Sources(spark, folder)
    return trials.trial_cohort_history(
        tables.users, tables.subscriptions, tables.meetings, launch
    )


def trial_definition_gap(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Identify the people who cause the cohort, funnel and trend trial totals to differ."""
    tables = Sources(spark, folder)
    return trials.trial_definition_gap(tables.users, tables.subscriptions, launch)


def consult_outcomes(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    **elsewhere: TableSource,
) -> DataFrame:
    """Summarize consult verdicts by whether the member is still subscribed.

    Pass ``health_profiles=`` to override the source that verdicts are read from.
    """
    tables = Sources(spark, folder, **elsewhere)
    return consults.consult_outcomes(_members(tables, launch), tables.health_profiles)


def consult_verdicts(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    **elsewhere: TableSource,
) -> DataFrame:
    """Return the doctor's verdict for each trial member who attended a consult."""
    tables = Sources(spark, folder, **elsewhere)
    verdicts = consults.consult_verdicts(
        _members(tables, launch), tables.health_profiles
    )
    return verdicts.select("user_id", "active", "live_profiles", "verdict")


def recovery_audiences(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Overwrite the stored mailing lists of the recovery campaigns and return the new lists."""
    tables = Sources(spark, folder)
    recipients = audiences.build_recovery_audiences(
        _members(tables, launch), tables.health_profiles, tables.device_tokens, launch
    )
    audience_table = StoredTable(
        spark, store or new_scratch_path(spark, "audiences"), partition="audience"
    )
    audience_table.replace(recipients)
    return audience_table.read()


def campaign_recovery_effect(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compare booking, rebooking and install rates with and without a recovery email."""
    user_table_names = (
        "users",
        "subscriptions",
        "subscription_changes",
        "health_profiles",
        "device_tokens",
    )
    tables = Sources(spark, folder).several(
        *user_table_names, "meetings", "campaign_deliveries"
    )
    return recovery.recovery_effect(launch, **tables)


def trial_paid_conversion(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count trial and non-trial subscriptions that are paying at and after the start of billing."""
    tables = Sources(spark, folder)
    changes = tables.subscription_changes
    return billing.paid_conversion(tables.users, tables.subscriptions, changes, launch)


# Meetings


def meeting_activity(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the meeting count per email, with attended, missed and upcoming flags."""
    return meetings.meeting_activity(Sources(spark, folder).meetings, launch)


def reschedule_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each meeting to its original booking and compute the cumulative delay."""
    return meetings.reschedule_chains(Sources(spark, folder).meetings)


# Accounts


def account_funnel(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the funnel's eight database counts, from sign-up to prescription and app install."""
    tables = Sources(spark, folder)
    return accounts.account_funnel(
        _load_signups(tables, launch), launch, **tables.several(*FACT_TABLES)
    )


def account_funnel_subtotals(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the account funnel per flow and segment, with exact subtotals and a grand total."""
    tables = Sources(spark, folder)
    patients = population.filter_patients(tables.users, launch).where(
        population.since_launch(launch)
    )
    return accounts.funnel_subtotals(patients, launch, **tables.several(*FACT_TABLES))


def account_milestones(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the time each account in the flow first reached each milestone."""
    timestamp_cols = (f"{name}_at" for name in milestones.MILESTONES)
    return _load_milestones(Sources(spark, folder), launch).select(
        "user_id", "created_at", *timestamp_cols
    )


def daily_milestones(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count new accounts, trial starts and first bookings, consults and prescriptions per day."""
    tables = Sources(spark, folder)
    facts = tables.several("subscriptions", "meetings", "prescriptions")
    return milestones.daily_milestones(_load_signups(tables, launch), launch, **facts)


def signup_week_conversion(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute 1-, 7-, 14- and 30-day conversion rates per sign-up week and milestone."""
    return milestones.signup_week_conversion(
        _load_milestones(Sources(spark, folder), launch), launch
    )


def approx_milestone_delays(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute approximate percentiles of the hours from sign-up to each milestone, per segment."""
    return milestones.milestone_delays(
        _load_milestones(Sources(spark, folder), launch), ["segment"]
    )


def prescription_retention(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute refill retention for the flow's patients by month of first prescription."""
    tables = Sources(spark, folder)
    return refills.prescription_retention(
        _load_signups(tables, launch), tables.prescriptions, launch
    )


def flow_baseline_comparison(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compare no-show rate and time to consult between the new flow and the baseline."""
    tables = Sources(spark, folder)
    return comparisons.baseline_comparison(tables.users, tables.meetings, launch)


def flow_conversion_lift(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the flow's activation, booking and app install lift over baseline, per segment."""
    tables = Sources(spark, folder)
    return comparisons.conversion_lift(
        tables.users,
        tables.subscriptions,
        tables.meetings,
        tables.device_tokens,
        launch,
    )


def consult_wait_curve(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the share of patients still awaiting a first consult, by flow and days elapsed."""
    tables = Sources(spark, folder)
    return comparisons.consult_wait_curve(tables.users, tables.meetings, launch)


# Audits


def flow_population_audit(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Report whether each account is in the funnel population, or which filter excluded it."""
    return population.audit_population(Sources(spark, folder).users, launch)


def source_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count database integrity issues that drop or double-count people in the funnel."""
    return audits.audit_integrity(**Sources(spark, folder).several(*DATABASE_TABLES))


def account_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts by shared emails and devices to measure account duplication."""
    tables = Sources(spark, folder)
    return audits.resolve_identity_groups(tables.users, tables.device_tokens)


# Leads


def lead_classification(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Assign an eligibility bucket to each form response since launch."""
    return _load_leads(Sources(spark, folder), launch).select("token", "day", "bucket")


def form_fields_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each form response's tagged answers and variables into typed rows."""
    return decode_fields(Sources(spark, folder).form_responses)


def form_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each form field's types per week to detect schema drift that breaks a rule."""
    return leads.field_drift(Sources(spark, folder).form_responses)


def eligibility_report(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count form opens, completed forms and leads per eligibility bucket."""
    tables = Sources(spark, folder)
    form_opens = services.form_opens(tables.api_pulls.where(col("segment") == OVERALL))
    return leads.eligibility_report(_load_leads(tables, launch), form_opens)


def daily_leads(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count completed and eligible form responses per day."""
    return leads.daily_leads(_load_leads(Sources(spark, folder), launch))


def ineligibility_reason_overlap(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Report the co-occurrence of lead ineligibility reasons."""
    return leads.reason_overlap(_load_leads(Sources(spark, folder), launch))


def eligibility_rule_conflicts(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Report leads accepted with a rule violation or rejected without one, per segment and week."""
    return leads.rule_conflicts(
        _load_leads(Sources(spark, folder), launch), ["segment"]
    )


def lead_conversion(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute lead conversion to accounts and trials per eligibility bucket."""
    tables = Sources(spark, folder)
    return leads.lead_conversion(
        _load_leads(tables, launch), tables.users, tables.subscriptions
    )


# Traffic


def form_views_daily(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count daily page views of the flow's lead form across both event names."""
    events = Sources(spark, folder).product_events
    return traffic.daily_traffic(events, launch, {"op": traffic.MEASURES["op"]})


def site_visitors_daily(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count daily unique site visitors across all flows."""
    events = Sources(spark, folder).product_events
    return traffic.daily_traffic(events, launch, {"web": traffic.MEASURES["web"]})


def local_day_traffic(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count form views and site visitors per day in the business's local time zone."""
    return traffic.local_day_traffic(Sources(spark, folder).product_events, launch)


def onboarding_step_totals(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return summed daily unique visitors and overall distinct visitors per onboarding step."""
    return traffic.step_totals(Sources(spark, folder).product_events, launch)


def event_segmentation(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    units: Sequence[str] = UNITS,
) -> DataFrame:
    """Count the flow's events and unique visitors per event name, by hour, day, week and month."""
    events = Sources(spark, folder).product_events
    return traffic.event_segmentation(
        traffic.filter_events(events, launch, flow_only=True), units
    )


def event_property_segmentation(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    where: Mapping[str, str] | None = None,
    breakdown: str = "channel",
) -> DataFrame:
    """Count daily events matching ``where`` by ``breakdown`` property (default: iOS by channel)."""
    events = traffic.filter_events(Sources(spark, folder).product_events, launch)
    property_filters = {"platform": "ios"} if where is None else where
    return traffic.property_segmentation(events, property_filters, breakdown)


def segmentation_requests(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    requests: Sequence[segmentation.SegmentationRequest] = (),
) -> DataFrame:
    """Evaluate segmentation requests, each with its own event, date range, time unit and filters.

    Request IDs start at 1. If ``requests`` is empty, four default requests are evaluated.
    """
    request_cls = segmentation.SegmentationRequest
    step_events = traffic.STEP_EVENTS
    flow_filters = {"landing_source": launch.flow}
    social_filters = {"props.platform": "android", "props.channel": "social"}
    release_filters = {"segment": "direct", "props.app.version": "3.6"}
    requests = requests or [
        request_cls(
            traffic.FORM_VIEWS[1], launch.start, launch.today, filters=flow_filters
        ),
        request_cls(
            traffic.SITE_VIEW, launch.baseline_start, launch.today, "month", "unique"
        ),
        request_cls(
            step_events["reg_started"],
            date(2026, 8, 5),
            date(2026, 11, 19),
            "week",
            "unique",
            social_filters,
        ),
        request_cls(
            step_events["otp_sent"],
            date(2026, 11, 9),
            date(2026, 11, 30),
            "hour",
            filters=release_filters,
        ),
    ]
    events = Sources(spark, folder).product_events
    return segmentation.evaluate_requests(events, dict(enumerate(requests, start=1)))


def rolling_site_visitors(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count exact unique site visitors over rolling 7- and 28-day windows and since launch."""
    return traffic.rolling_visitors(Sources(spark, folder).product_events, launch)


def weekly_visitor_retention(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute weekly visitor retention, with cohorts defined by the week of the first visit."""
    return traffic.weekly_retention(Sources(spark, folder).product_events, launch)


def approx_unique_visitors(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    load: bool = True,
) -> DataFrame:
    """Incrementally load new event files into the stored sketches and estimate unique visitors.

    If ``load`` is false, skip ingestion and use only the existing sketches.
    """
    store = store or new_scratch_path(spark, "visitor-sketches")
    sketch_table = StoredTable(spark, store, merge=sketches.merge_sketches)
    if load:
        with new_arrivals(
            Sources(spark, folder).product_events, f"{store}/files"
        ) as events:
            sketch_table.add_batch(sketches.daily_visitor_sketches(events))
    return sketches.estimate_visitors(sketch_table.read(), launch)


def approx_heavy_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (probes and crawlers) that send at least 0.1% of all events."""
    return sketches.find_heavy_hitters(Sources(spark, folder).product_events)


def robot_traffic_daily(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Measure bot traffic in each day's reported form views and site visitors."""
    return robots.robot_traffic(Sources(spark, folder).product_events, launch)


# Journeys


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's sessions with their entry and exit points."""
    return journeys.visitor_sessions(Sources(spark, folder).product_events)


def step_transitions(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Summarize visitor transitions between consecutive events, including drop-offs."""
    return journeys.step_transitions(Sources(spark, folder).product_events, launch)


def ordered_step_funnel(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count visitors who complete the onboarding steps in order within a day, with time taken."""
    return journeys.ordered_funnel(Sources(spark, folder).product_events, launch)


def journey_completion_chance(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Compute the probability that a visitor eventually registers, by segment and current event."""
    return journeys.completion_probability(
        Sources(spark, folder).product_events, launch
    )


def signup_channel_attribution(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Attribute each new account to its first-touch and last-touch marketing channels."""
    tables = Sources(spark, folder)
    return attribution.attribute_channels(
        _load_signups(tables, launch), tables.product_events
    )


# Campaigns and external services


def campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall dashboard's six totals per configured email campaign, in journey order."""
    tables = Sources(spark, folder)
    catalog = tables.campaigns.withColumn("segment", lit(OVERALL))
    report = campaigns.campaign_report(
        catalog, tables.api_pulls.where(col("segment") == OVERALL)
    )
    return report.drop("segment").orderBy("journey_position", "campaign_id")


def campaign_last_good(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dashboard's campaign totals from the latest successful API pull."""
    return campaigns.latest_successful_totals(Sources(spark, folder).api_pulls)


def campaign_weekly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly delivery, open, click, conversion and unsubscribe rates per campaign."""
    daily_metrics = campaigns.latest_daily_metrics(Sources(spark, folder).api_pulls)
    return campaigns.weekly_rates(campaigns.daily_history(daily_metrics))


def pulled_traffic_daily(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the event service's daily form view, site visitor and step counts per dashboard."""
    return services.pulled_traffic(Sources(spark, folder).api_pulls, launch)


def pull_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive failures per service request, with the time to recovery."""
    return services.pull_outages(Sources(spark, folder).api_pulls)


def _load_signups(tables: Sources, launch: Launch) -> DataFrame:
    return population.filter_flow_population(tables.users, launch)


def _members(tables: Sources, launch: Launch) -> DataFrame:
    return trials.trial_members(
        tables.users, tables.subscriptions, tables.meetings, launch
    )


def _load_leads(tables: Sources, launch: Launch) -> DataFrame:
    return leads.classify_leads(tables.form_responses, launch)


def _load_milestones(tables: Sources, launch: Launch) -> DataFrame:
    facts = tables.several(*FACT_TABLES)
    return milestones.account_milestones(_load_signups(tables, launch), launch, **facts)
