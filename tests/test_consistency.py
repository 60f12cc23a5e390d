"""Consistency checks across reports, and between grouped and single-group runs of a report."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelworks import Sources
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.plans import (
    accounts,
    consults,
    leads,
    milestones,
    queries,
    traffic,
    trials,
)
from funnelworks.plans.population import filter_flow_population
from funnelworks.sources.schemas import FACT_TABLES
from tests.support.comparing import (
    assert_rows_equal,
    collect_single_row,
    collect_sorted_rows,
)


def outcomes(tables, by):
    members_df = trials.trial_members(
        tables.users, tables.subscriptions, tables.meetings, DEFAULT_LAUNCH, by
    )
    return consults.consult_outcomes(members_df, tables.health_profiles, by)


def funnel(tables, by):
    signups_df = filter_flow_population(tables.users, DEFAULT_LAUNCH)
    return accounts.account_funnel(
        signups_df, DEFAULT_LAUNCH, by=by, **tables.several(*FACT_TABLES)
    )


def daily_milestones(tables, by):
    fact_tables = tables.several("subscriptions", "meetings", "prescriptions")
    return milestones.daily_milestones(
        filter_flow_population(tables.users, DEFAULT_LAUNCH),
        DEFAULT_LAUNCH,
        by,
        **fact_tables
    )


def daily_leads(tables, by):
    return leads.daily_leads(
        leads.classify_leads(tables.form_responses, DEFAULT_LAUNCH), by
    )


def steps(tables, by):
    return traffic.step_totals(tables.product_events, DEFAULT_LAUNCH, by)


def segmentation(tables, by):
    return traffic.event_segmentation(
        traffic.filter_events(tables.product_events, DEFAULT_LAUNCH), by=by
    )


@pytest.mark.parametrize(
    "report", [outcomes, funnel, daily_milestones, daily_leads, steps, segmentation]
)
def test_null_group_matches_report_on_filtered_input(at_scale, awkward, report):
    tables = Sources(at_scale, awkward)
    is_null_segment = col("segment").isNull()
    segmented_tables = tables.several("users", "product_events", "form_responses")
    filtered_tables = tables.replacing(
        **{name: df.where(is_null_segment) for name, df in segmented_tables.items()}
    )
    null_group_df = report(tables, ["segment"]).where(is_null_segment).drop("segment")
    assert_rows_equal(null_group_df, collect_sorted_rows(report(filtered_tables, [])))


def test_cohort_buckets_sum_to_totals_and_match_consult_outcomes(spark, small):
    cohort = collect_single_row(queries.trial_cohort(spark, small))
    assert cohort["trials"] == sum(cohort[bucket] for bucket in trials.BUCKETS) > 0
    assert (
        cohort["stuck"]
        == cohort["st_noshow"] + cohort["st_never"] + cohort["st_cancel"]
    )
    assert cohort["unsub"] == cohort["gone"] + cohort["unsub_after_dr"]
    assert (
        cohort["seen"]
        == collect_single_row(queries.consult_outcomes(spark, small))["reached"]
    )


def test_definition_gap_reconciles_cohort_funnel_and_trend_trials(spark, small):
    cohort_trials = collect_single_row(queries.trial_cohort(spark, small))["trials"]
    funnel_trials = collect_single_row(queries.account_funnel(spark, small))["trials"]
    (trend_trials,) = queries.daily_milestones(spark, small).agg(F.sum("tr")).first()
    gap_df = queries.trial_definition_gap(spark, small)
    differences = gap_df.selectExpr(
        "sum(in_cohort - in_funnel)", "sum(in_trend - in_funnel)"
    ).first()
    assert differences == (cohort_trials - funnel_trials, trend_trials - funnel_trials)


def test_eligibility_buckets_sum_to_completed_forms(spark, small):
    report = collect_single_row(queries.eligibility_report(spark, small))
    assert report["completed"] == sum(report[bucket] for bucket in leads.BUCKETS) > 0
