"""Tests for the daily refresh: published output, source outages, interrupted and concurrent runs."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from funnelworks import Sources
from funnelworks.dashboard import blocks
from funnelworks.dashboard.corrections import read_corrections
from funnelworks.dashboard.export import read_payloads
from funnelworks.dashboard.refresh import IncompleteRunError, refresh
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.snapshots import check_required_keys, get_latest_snapshot
from funnelworks.dashboard.store import DashboardStore
from funnelworks.definitions import definition
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.plans.traffic import FORM_VIEWS, STEP_EVENTS
from tests.support.comparing import (
    JOB_ERRORS,
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
    collect_sorted_rows,
)
from tests.support.rows import (
    campaign,
    campaign_pull,
    event,
    metric,
    event_series_pull,
    stamp,
    trend_row,
    trial,
    user,
)


@pytest.fixture
def store(spark, tmp_path):
    return DashboardStore(spark, str(tmp_path / "store"))


@pytest.fixture
def sources(spark, tables):
    return lambda **rows_by_table: Sources(spark, tables(**rows_by_table))


def collect_funnel_metrics(run) -> dict:
    return collect_by_key(
        run.values().where("block = 'funnel'"), "metric", "metric_value"
    )


def test_refresh_publishes_all_tables_and_export(spark, small, tmp_path):
    tables = Sources(spark, small)
    store = DashboardStore(spark, str(tmp_path), history=tables)
    run = refresh(tables, store, DEFAULT_LAUNCH)

    definition_names = {
        "trend": "daily_trend",
        "campaigns": "campaign_report",
        "notes": "refresh_notes",
    }
    for table, name in definition_names.items():
        published_df = store.current(table, Scope.OVERALL).drop("segment", "changed")
        assert_matches_sql(published_df, small, definition(name))
    assert check_required_keys(store.current("metrics", Scope.OVERALL)).isEmpty()
    assert_rows_equal(
        run.read("stamps"), [(run.run_id, "all", DEFAULT_LAUNCH.as_of, True)]
    )
    entry_counts = collect_by_key(
        read_payloads(spark, run.export_folder, "all"), "block", "entries"
    )
    assert entry_counts.keys() > {"cohort", "funnel", "quiz", "rates", "trend", "email"}
    assert entry_counts["email"] == 12


def test_rerun_updates_only_timestamp_unless_any_table_changed(sources, store):
    an_hour_later = replace(
        DEFAULT_LAUNCH, as_of=DEFAULT_LAUNCH.as_of + timedelta(hours=1)
    )
    rows_by_table = {"users": [user(1)], "campaigns": [campaign(1)]}
    first_run = refresh(sources(**rows_by_table), store, DEFAULT_LAUNCH)
    rerun = refresh(sources(**rows_by_table), store, an_hour_later)
    assert (first_run.data_changed(), rerun.data_changed()) == (True, False)
    assert (
        collect_single_row(rerun.read("stamps"))["refreshed_at"] == an_hour_later.as_of
    )

    for change in ({"users": [user(1, created_at="2026-09-09")]}, {"campaigns": []}):
        rows_by_table |= change
        run = refresh(sources(**rows_by_table), store, DEFAULT_LAUNCH)
        assert run.data_changed()
        assert_rows_equal(run.values(), collect_sorted_rows(first_run.values()))
    assert [run.run_id for run in store.runs()] == [4, 3, 2, 1]


def test_metrics_from_corrupt_source_keep_previous_values(sources, store, tmp_path):
    events = [
        event(1, name, "2026-08-01")
        for name in (FORM_VIEWS[0], STEP_EVENTS["otp_sent"])
    ]
    refresh(sources(users=[user(1)], product_events=events), store, DEFAULT_LAUNCH)
    corrupt_file = Path(tmp_path, "damaged.parquet")
    corrupt_file.write_text("made up for the test: text in place of a Parquet file")
    tables = sources(users=[user(1), user(2)]).replacing(
        product_events=str(corrupt_file)
    )
    run = refresh(tables, store, DEFAULT_LAUNCH)

    assert (
        collect_funnel_metrics(run)["otp_sent"],
        collect_funnel_metrics(run)["accounts"],
    ) == (1, 2)
    carried_forward = collect_by_key(
        run.read("metrics").where("block = 'step_finished'"), "metric", "kept"
    )
    assert carried_forward == {
        "quiz": False,
        "registration": True,
        "otp": True,
        "name": True,
    }
    assert_rows_equal(run.read("trend").where("ac > 0").select("op", "ac"), [(1, 2)])
    note = collect_single_row(run.read("notes"))
    assert (note["kind"], note["subject"], len(note["error"])) == (
        "SOURCE",
        "traffic",
        140,
    )


@pytest.mark.parametrize("scope", Scope)
def test_refresh_republishes_previous_values_when_all_sources_fail(
    spark, sources, store, scope
):
    pulls = [
        campaign_pull(1, {"sent": [5]}, segment=segment) for segment in ("all", "north")
    ]
    pulls.append(event_series_pull(FORM_VIEWS[0], {}))
    tables = sources(
        users=[user(1)],
        subscriptions=[trial(1)],
        campaigns=[campaign(1)],
        api_pulls=pulls,
    )
    previous_run = refresh(tables, store, DEFAULT_LAUNCH, scope)
    run = refresh(
        Sources(spark, f"{previous_run.root}/nowhere"), store, DEFAULT_LAUNCH, scope
    )
    assert not run.data_changed()
    assert_rows_equal(run.values(), collect_sorted_rows(previous_run.values()))
    num_dashboards, num_builders = {Scope.EVERY: (2, 9), Scope.PULLED: (1, 11)}.get(
        scope, (1, 9)
    )
    assert_rows_equal(run.read("campaigns").select("sent"), [(5,)] * num_dashboards)
    assert (
        run.read("notes").where("kind = 'SOURCE'").count()
        == num_dashboards * num_builders
    )


def test_invalid_campaign_pull_does_not_overwrite_published_totals(sources, store):
    for series in ({"sent": [5]}, {"sent": [None]}):
        tables = sources(campaigns=[campaign(1)], api_pulls=[campaign_pull(1, series)])
        run = refresh(tables, store, DEFAULT_LAUNCH)
    assert_rows_equal(run.read("campaigns").select("sent", "ok"), [(5, False)])


def test_corrections_reset_guard_baseline_and_set_manual_metrics(
    spark, sources, store, tmp_path
):
    def refresh_with_corrections(*lines: str):
        csv_path = Path(tmp_path, "corrections.csv")
        csv_path.write_text(
            "\n".join(["segment,block,metric,side,metric_value", *lines])
        )
        corrections_df = read_corrections(spark, str(csv_path))
        return refresh(
            sources(users=[user(1), user(2)]),
            store,
            DEFAULT_LAUNCH,
            corrections=corrections_df,
        )

    refresh(sources(users=map(user, range(9))), store, DEFAULT_LAUNCH)
    reset_run = refresh_with_corrections(
        "all,funnel,accounts,new,1", "north,funnel,accounts,new,1"
    )
    assert collect_funnel_metrics(reset_run)["accounts"] == 2

    edited_run = refresh_with_corrections(
        "all,cohort,no_show_rate,old,12.5", "all,funnel,installed,new,7"
    )
    changed_df = edited_run.read("metrics").where("changed")
    assert collect_by_key(changed_df, "metric", "side", "metric_value") == {
        ("no_show_rate", "old"): 12.5
    }
    with pytest.raises(JOB_ERRORS):
        refresh_with_corrections("all,funnel,accounts,new,many")
    assert next(store.runs()) == edited_run


def test_uncommitted_run_is_ignored_by_readers_and_guard(sources, store, monkeypatch):
    first_run = refresh(sources(users=map(user, range(2))), store, DEFAULT_LAUNCH)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "commit", lambda run: 1 / 0)
        refresh(sources(users=map(user, range(50))), store, DEFAULT_LAUNCH)
    assert_rows_equal(store.metric_history().select("run_id").distinct(), [(1,)])

    retry_run = refresh(sources(users=map(user, range(3))), store, DEFAULT_LAUNCH)
    assert (
        collect_funnel_metrics(first_run)["accounts"],
        collect_funnel_metrics(retry_run)["accounts"],
    ) == (2, 3)
    assert check_required_keys(store.metric_history()).isEmpty()


def test_run_missing_required_key_publishes_nothing(sources, store, monkeypatch):
    original_conversion_rates = blocks.conversion_rates
    monkeypatch.setattr(
        blocks,
        "conversion_rates",
        lambda df: original_conversion_rates(df).where("rate <> 'app'"),
    )
    with pytest.raises(IncompleteRunError, match="all has rates/app 0 times"):
        refresh(sources(), store, DEFAULT_LAUNCH)
    assert not list(store.runs())


def test_commit_fails_if_concurrent_run_committed_first(store):
    slow_run = store.begin(Scope.OVERALL)
    fast_run = store.begin(Scope.OVERALL)
    store.commit(fast_run)
    with pytest.raises(FileExistsError):
        store.commit(slow_run)
    assert list(store.runs()) == [fast_run]


def test_guard_and_change_detection_apply_per_segment(spark, sources, tmp_path):
    previous_counts = {"all": 70, "north": 40}
    history = sources(
        published_metrics=[
            *(
                metric(6, "funnel", "accounts", n, segment=segment)
                for segment, n in previous_counts.items()
            ),
            *(stamp(6, segment=segment) for segment in previous_counts),
        ],
        published_trend=[trend_row("2026-08-01", segment="closed")],
    )
    store = DashboardStore(spark, str(tmp_path / "store"), history)
    users = [
        user(n, segment=name) for n, name in enumerate(["north", "south", "all", None])
    ]
    refresh(sources(users=users), store, DEFAULT_LAUNCH, Scope.SEGMENTS)
    run = refresh(
        sources(users=[*users, user(9, segment="south")]),
        store,
        DEFAULT_LAUNCH,
        Scope.SEGMENTS,
    )

    accounts_df = get_latest_snapshot(store.metric_history()).where(
        "metric = 'accounts'"
    )
    assert_rows_equal(
        accounts_df.select("segment", "run_id", "metric_value"),
        [("all", 6, 70.0), ("north", 8, 40.0), ("south", 8, 2.0), ("closed", 8, 0.0)],
    )
    changed_by_segment = collect_by_key(run.read("stamps"), "segment", "data_changed")
    assert changed_by_segment == {"north": False, "south": True, "closed": False}
