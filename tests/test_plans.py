"""Tests for physical plan properties that affect performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from funnelworks.catalog import QUERIES


@pytest.fixture(scope="module")
def plan(spark, small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain_query(name: str) -> str:
        with redirect_stdout(StringIO()) as buffer:
            QUERIES[name](session, small).explain("formatted")
        return buffer.getvalue()

    return explain_query


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("lead_classification", 1, 0),
        ("campaign_series_ingest", 1, 0),
        ("meeting_activity", 1, 1),
        ("visitor_sessions", 1, 1),
        ("trend_anomalies", 1, 1),
        ("form_views_daily", 1, 2),
        ("trial_cohort", 3, 5),
        ("account_funnel", 5, 5),
    ],
)
def test_report_scans_each_table_once_with_expected_shuffle_count(
    plan, name, scans, shuffles
):
    operators = re.findall(r"^\(\d+\) (\w+)", plan(name), re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [op for op in operators if re.search("Cartesian|Broadcast|Python", op)]


def test_sessionization_sorts_events_once(plan):
    assert (
        len(re.findall(r"^\(\d+\) Sort", plan("visitor_sessions"), re.MULTILINE)) == 1
    )


def test_event_scan_pushes_down_filters_and_prunes_props(plan):
    plan_text = plan("site_visitors_daily")
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan_text)
    assert (
        "EqualTo(event_name,Landing view)" in pushed_filters
        and "GreaterThanOrEqual(ts," in pushed_filters
    )
    assert "props" not in plan_text


def test_lead_classification_prunes_free_text_answer_fields(plan):
    (answers_schema,) = re.findall(
        r"ReadSchema: .*answers:(.*),variables:", plan("lead_classification")
    )
    assert "text" not in answers_schema and "email" not in answers_schema


@pytest.mark.parametrize("name", ["daily_leads", "conversion_rates"])
def test_eligible_lead_counts_prune_answers_column(plan, name):
    assert not re.search(r"ReadSchema: .*answers", plan(name))
