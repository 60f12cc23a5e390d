"""Data quality notes for a run: source failures, guard fallbacks and reconciliation mismatches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, max_by, struct

from funnelworks.dashboard.quality import reconcile_totals
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import latest_per_key
from funnelworks.operators.frames import explode_records
from funnelworks.sources.pulls import (
    MAX_ERROR_LENGTH,
    PULL_ORDER,
    truncate_error,
    with_parsed_body,
)

NOTE_SCHEMA = """segment string, kind string, subject string, observed double, expected double,
    error string, message string"""

# Endpoints whose responses feed directly into a dashboard.
MONITORED_ENDPOINTS = ("form_insights", "campaign_metrics")


def build_failed_pull_notes(pulls: DataFrame) -> DataFrame:
    """Build a SOURCE note for each dashboard and endpoint where a latest pull is unusable."""
    monitored_pulls = pulls.where(col("endpoint").isin(*MONITORED_ENDPOINTS)).drop(
        "event_name"
    )
    latest_pulls = latest_per_key(
        monitored_pulls, ["segment", "endpoint", "campaign_id"], PULL_ORDER
    )
    last_error = max_by(truncate_error(), struct(*PULL_ORDER))
    failures = (
        with_parsed_body(latest_pulls)
        .where("reply IS NULL")
        .groupBy("segment", "endpoint")
        .agg(count("*").alias("failed"), last_error.alias("error"))
    )
    template = "%s: %.0f of the newest pulls failed"
    return _build_notes(
        failures,
        "SOURCE",
        template,
        subject="endpoint",
        observed="failed",
        error="error",
    )


def build_failed_builder_notes(
    dashboards: DataFrame, errors: Mapping[str, str]
) -> DataFrame:
    """Build a SOURCE note on every dashboard for each failed builder."""
    records = (
        {"builder": name, "error": error[:MAX_ERROR_LENGTH]}
        for name, error in errors.items()
    )
    failures = explode_records(dashboards, ["segment"], records)
    template = "%s: could not be built; kept the last values"
    return _build_notes(
        failures, "SOURCE", template, subject="builder", observed="1", error="error"
    )


def build_failed_feed_notes(feed_health: DataFrame) -> DataFrame:
    """Build a SOURCE note for each dashboard and event service feed missing a successful pull."""
    failures = feed_health.where("missing > 0")
    template = "%s: no good pull of %.0f of its events; kept the last values"
    return _build_notes(
        failures, "SOURCE", template, subject="feed", observed="missing"
    )


def build_sanity_notes(funnel: DataFrame) -> DataFrame:
    """Build a SANITY note for each funnel stage where the guard rejected the fresh count."""
    held_stages = funnel.where("held")
    template = "%s: counted only %.0f; kept %.0f"
    return _build_notes(
        held_stages,
        "SANITY",
        template,
        subject="stage",
        observed="fresh",
        expected="metric_value",
    )


def build_invariant_notes(
    funnel: DataFrame, trend: DataFrame, launch: Launch
) -> DataFrame:
    """Build an INVARIANT note for each funnel stage that does not reconcile with its daily sum."""
    stages = funnel.selectExpr("segment", "stage", "metric_value AS total")
    mismatches = reconcile_totals(trend, stages, launch).where("warn")
    template = "%s: the days add up to %.0f, not %.0f"
    return _build_notes(
        mismatches,
        "INVARIANT",
        template,
        subject="stage",
        observed="daily_sum",
        expected="total",
    )


def _build_notes(
    df: DataFrame,
    kind: str,
    template: str,
    *,
    subject: str,
    observed: str,
    expected: str = "0",
    error: str = "NULL",
) -> DataFrame:
    """Build one note per row, matching :data:`NOTE_SCHEMA`. Keyword args are SQL expressions."""
    notes = df.selectExpr(
        "segment",
        f"'{kind}' AS kind",
        f"{subject} AS subject",
        f"double({observed}) AS observed",
        f"double({expected}) AS expected",
        f"string({error}) AS error",
    )
    return notes.withColumn(
        "message", format_string(template, "subject", "observed", "expected")
    )
