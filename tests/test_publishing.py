"""Tests for successive dashboard runs (quiet, corrected, pulled traffic) and reports on them."""

from dataclasses import replace
from pathlib import Path

import pytest

from funnelworks import Sources
from funnelworks.dashboard import queries
from funnelworks.dashboard.export import read_payloads
from funnelworks.dashboard.figures import Builders
from funnelworks.dashboard.refresh import refresh
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.store import DATA_TABLES, DashboardStore
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW, STEP_EVENTS
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
)
from tests.support.rows import (
    AS_OF,
    at,
    campaign,
    correction,
    day,
    event,
    meeting,
    metric,
    form_opens_pull,
    event_series_pull,
    stamp,
    trend_row,
    user,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "store")


def test_only_changed_dashboards_are_rewritten(spark, tables, root):
    data_dir = tables(
        users=[user(1), user(2, segment="south")],
        meetings=[meeting(1, starts_at="2027-01-05 09:00")],
        campaigns=[campaign(1)],
        api_pulls=[form_opens_pull(None, segment="south")],
    )
    history_df = queries.quiet_run_history(spark, data_dir, store=root)
    second_run_at = at("2027-01-05 12:05")
    third_run_at = at("2027-01-05 12:10")
    assert_rows_equal(
        history_df,
        [
            *(
                (1, segment, 58, 340, True, at(AS_OF), 1)
                for segment in ("all", "north", "south")
            ),
            *(
                (2, segment, 1, 1, True, second_run_at, 2)
                for segment in ("all", "north")
            ),
            *(
                (3, segment, 0, 0, False, third_run_at, 2)
                for segment in ("all", "north")
            ),
            (2, "south", 0, 0, False, second_run_at, 1),
            (3, "south", 0, 0, False, third_run_at, 1),
        ],
    )
    store = DashboardStore(spark, root)
    unchanged_run, second_run, first_run = store.runs()
    for table in DATA_TABLES:
        assert spark.read.parquet(unchanged_run.path(table)).isEmpty()
        assert (
            spark.read.parquet(second_run.path(table))
            .where("segment = 'south'")
            .isEmpty()
        )
        assert unchanged_run.read(table).count() == first_run.read(table).count()
    assert collect_single_row(unchanged_run.read("notes"))["subject"] == "form_insights"
    assert not read_payloads(spark, store.export_folder("south"), "south").isEmpty()
    for run, expected in [(first_run, 0), (unchanged_run, 1)]:
        actual = collect_by_key(
            run.values().where("metric = 'meeting_done'"), "segment", "metric_value"
        )
        assert actual == {"all": expected, "north": expected, "south": 0}


def test_listing_dashboards_does_not_scan_data_tables(spark, tables, root):
    data_dir = tables(
        users=[user(1)],
        published_metrics=[stamp(1, segment="east")],
        published_trend=[trend_row("2026-08-01", segment="west")],
    )
    sources = Sources(spark, data_dir)
    store = DashboardStore(spark, root, sources)
    assert_rows_equal(store.segments(Scope.EVERY), [("east",), ("west",)])
    refresh(sources, store, DEFAULT_LAUNCH, Scope.EVERY)
    segments_df = store.segments(Scope.SEGMENTS)
    assert_rows_equal(segments_df, [("east",), ("north",), ("west",)])
    assert {Path(file).parent.name for file in segments_df.inputFiles()} == {"heads"}


def test_visitors_are_deduplicated_overall_and_per_segment(spark, tables):
    visits = [(1, "north"), (1, "north"), (1, "south"), (2, None), (3, "all")]
    events = [
        event(visitor, SITE_VIEW, "2026-08-01", segment=segment)
        for visitor, segment in visits
    ]
    sources = Sources(spark, tables(product_events=events))
    traffic_df = Builders(
        sources, DEFAULT_LAUNCH, Scope.EVERY, Scope.EVERY.dashboards(spark)
    ).traffic()
    assert collect_by_key(traffic_df, "segment", "web") == {
        "all": 3,
        "north": 1,
        "south": 1,
    }
    event_counts_df = (
        Scope.EVERY.assign(sources.product_events).groupBy("segment").count()
    )
    assert_rows_equal(event_counts_df, [("all", 5), ("north", 2), ("south", 1)])


def test_corrections_release_or_trigger_holds_and_apply_once(spark, tables, root):
    corrections = [
        correction("funnel", "accounts", 500),
        correction("funnel", "accounts", 2),
        correction("funnel", "accounts", float("nan")),
        correction("funnel", "accounts", 500, entered_at=AS_OF),
        correction("funnel", "trials", 500, entered_at="2027-01-03 05:59"),
        correction("rates", "form", 12.5, side="old", entered_at="2027-01-03 06:00"),
        correction("funnel", "accounts", 9.9, segment="north", entered_at="2020-01-01"),
        correction("funnel", "accounts", 7, segment="misspelt"),
        correction("marker", "stamp", 1),
    ]
    published = [metric(1, "funnel", "accounts", 90), stamp(1)]
    data_dir = tables(
        users=[user(1)], published_metrics=published, metric_corrections=corrections
    )

    def refresh_and_get_affected_metrics():
        metrics_df = queries.daily_refresh_corrected(spark, data_dir, store=root)
        return metrics_df.where(
            "held OR entered IS NOT NULL OR metric_value = 12.5"
        ).drop("block", "side")

    assert_rows_equal(
        refresh_and_get_affected_metrics(),
        [
            ("all", "accounts", 1, 2, False),
            ("all", "form", 12.5, 12.5, False),
            ("north", "accounts", 9, 9.9, True),
        ],
    )
    expected_after_rerun = [
        ("all", "form", 12.5, None, False),
        ("north", "accounts", 9, None, True),
    ]
    assert_rows_equal(refresh_and_get_affected_metrics(), expected_after_rerun)


def test_pulled_traffic_refresh_updates_only_values_covered_by_pulls(
    spark, tables, root
):
    pulls = [
        *(
            event_series_pull(name, {"2026-07-19": 50, "2026-08-01": 4})
            for name in STEP_EVENTS.values()
        ),
        event_series_pull(FORM_VIEWS[0], {"2026-08-02": 3}),
        event_series_pull(FORM_VIEWS[1], {"2026-08-02": 2, "2026-08-04": 0}),
        event_series_pull(SITE_VIEW, {"2026-08-02": 70}, http_status=503),
        event_series_pull(FORM_VIEWS[0], {"2026-08-02": 70}, segment="north"),
        event_series_pull(STEP_EVENTS["otp_sent"], {"2026-08-02": 70}, segment="north"),
        event_series_pull(SITE_VIEW, {"2026-08-05": 0}, segment="north"),
    ]
    segments = "all", "north", "never pulled"
    data_dir = tables(
        api_pulls=pulls,
        published_metrics=[
            row | {"segment": segment}
            for segment in segments
            for row in (metric(1, "funnel", "otp_sent", 8), stamp(1))
        ],
        published_trend=[
            trend_row(f"2026-08-0{n}", segment=s) for n in "12345" for s in segments
        ],
    )
    Path(data_dir, "product_events.parquet").rename(Path(data_dir, "not at hand"))
    metrics_df = queries.pulled_traffic_refresh(spark, data_dir, store=root)

    otp_counts = collect_by_key(
        metrics_df.where("metric = 'otp_sent'"), "segment", "metric_value"
    )
    assert otp_counts == {"all": 4, "north": 8}
    trend = collect_by_key(
        metrics_df.where("block = 'trend'"),
        "segment",
        "metric",
        "trend_date",
        "metric_value",
    )
    dates = [day(f"2026-08-0{n}") for n in "123456"]
    assert {
        key[:2]: [trend[*key[:2], trend_date] for trend_date in dates] for key in trend
    } == {
        ("all", "op"): [9, 5, 0, 0, 9, 0],
        ("all", "web"): [9, 9, 9, 9, 9, 0],
        ("north", "op"): [9, 9, 9, 9, 9, 0],
        ("north", "web"): [9, 9, 9, 9, 0, 0],
    }
    notes_df = (
        next(DashboardStore(spark, root).runs()).read("notes").where("kind = 'SOURCE'")
    )
    expected_failures = [("all", "web"), ("north", "op"), ("north", "steps")]
    assert_rows_equal(notes_df.select("segment", "subject"), expected_failures)
    snapshot_df = queries.last_snapshot(spark, data_dir, root).where(
        "metric = 'otp_sent'"
    )
    assert collect_by_key(snapshot_df, "segment", "run_id") == {
        "all": 2,
        "north": 2,
        "never pulled": 1,
    }


def test_store_reports_use_latest_committed_run(spark, tables, root, monkeypatch):
    history_dir = tables(
        published_metrics=[stamp(4), metric(4, "funnel", "completed", 30)]
    )
    store = DashboardStore(spark, root)
    store.import_history(Sources(spark, history_dir))
    yesterday_launch = replace(DEFAULT_LAUNCH, as_of=at("2027-01-04 06:00"))
    queries.daily_refresh(spark, tables(users=[user(1)]), yesterday_launch, root)
    today_dir = tables(users=map(user, range(5)))
    queries.daily_refresh(spark, today_dir, store=root, health_profiles="/nowhere")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "commit", lambda run: 1 / 0)
        refresh(
            Sources(spark, tables(users=map(user, range(99)))), store, DEFAULT_LAUNCH
        )

    def run_report(query):
        return query(spark, "/nowhere", store=root).drop("segment")

    accounts_row = collect_single_row(
        run_report(queries.last_snapshot).where("metric = 'accounts'")
    )
    assert (accounts_row["run_id"], accounts_row["metric_value"]) == (6, 5)
    assert_rows_equal(
        run_report(queries.snapshot_changes).where("run_id = 6"),
        [(6, 5, 0, 0, 2, True)],
    )
    reconciliation_df = run_report(queries.snapshot_reconciliation).where("total > 0")
    assert_rows_equal(
        reconciliation_df,
        [("ac", "accounts", 5, 5, False), ("ld", "completed", 0, 30, True)],
    )
    assert_rows_equal(
        run_report(queries.trend_anomalies), [("ac", day("2026-08-01"), 5, 0, "spike")]
    )
    monthly_df = run_report(queries.trend_period_comparison).where("new_total > 0")
    assert_rows_equal(monthly_df, [(day("2026-08-01"), "ac", 5, 0, None)])
    assert_rows_equal(
        run_report(queries.dashboard_freshness), [(6, at(AS_OF), 0, 0, 0, 7)]
    )
    assert run_report(queries.snapshot_key_check).isEmpty()
    with pytest.raises(FileNotFoundError):
        queries.last_snapshot(spark, history_dir, f"{root}-mistyped")


def test_large_campaign_catalog_is_published_without_truncation(spark, tables, root):
    sources = Sources(spark, tables(campaigns=map(campaign, range(10_001))))
    run = refresh(sources, DashboardStore(spark, root), DEFAULT_LAUNCH)
    assert (run.read("campaigns").count(), run.failed_builders) == (10_001, ())


def test_builders_reuse_materialized_meeting_and_subscription_summaries(spark, tiny):
    builders = Builders(
        Sources(spark, tiny),
        DEFAULT_LAUNCH,
        Scope.OVERALL,
        Scope.OVERALL.dashboards(spark),
    )
    builder_fns = builders.everything()
    funnel_files, milestone_files = (
        set(builder_fns[name]().inputFiles()) for name in ("funnel", "milestones")
    )
    assert not [
        path
        for path in funnel_files | milestone_files
        if "meetings" in path or "subscr" in path
    ]
    assert (
        len(
            {
                Path(path).parent
                for path in funnel_files & milestone_files
                if "intermediate" in path
            }
        )
        == 2
    )
