"""Tests for the dashboard's sanity guard, merges and data quality checks, on hand-picked inputs."""

import json
from datetime import timedelta
from pathlib import Path

from funnelworks.dashboard import queries
from funnelworks.dashboard.export import SIDE_JSON_FIELDS, read_payloads
from funnelworks.dashboard.layout import REQUIRED_KEYS
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.plans.traffic import FORM_VIEWS
from funnelworks.sources.stored import StoredTable
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
)
from tests.support.rows import (
    campaign,
    day,
    event,
    metric,
    form_opens_pull,
    response,
    stamp,
    trend_row,
    user,
    variable,
)


def test_guard_rejects_zeros_and_steep_drops_but_accepts_exactly_half(spark, tables):
    cases = {
        "half": (1, 2.0, 1.0, None),
        "under half": (1, 2.9, 2.0, "drop"),
        "zero": (0, 1.0, 1.0, "zero"),
        "zero after a fraction": (0, 0.5, 0.0, "drop"),
        "unknown before": (0, None, 0.0, None),
        "not finite before": (1, float("inf"), 1.0, None),
    }
    history = [
        metric(1, "funnel", "accounts", previous, segment=s)
        for s, (_, previous, *_) in cases.items()
    ]
    source_dir = tables(
        users=[
            user(n, segment=s)
            for n, (s, (current, *_)) in enumerate(cases.items())
            if current
        ],
        published_metrics=history + [stamp(1, segment=segment) for segment in cases],
    )
    accounts_df = queries.segment_sanity_guard(spark, source_dir).where(
        "stage = 'accounts'"
    )
    expected = [(segment, *case[2:]) for segment, case in cases.items()]
    assert_rows_equal(accounts_df.select("segment", "published", "reason"), expected)


def test_funnel_guards_only_headline_metrics_and_records_rejected_values(
    spark, tables, tmp_path
):
    previous_metrics = {
        "eligible": 10.7,
        "completed": 4,
        "installed": 50,
        "qualified": 8,
    }
    source_dir = tables(
        form_responses=[response(variable("qualified", "yes")), response()],
        published_metrics=[
            *(metric(1, "funnel", *item) for item in previous_metrics.items()),
            stamp(1),
        ],
    )
    funnel_df = queries.full_funnel(spark, source_dir, store=str(tmp_path / "notes"))
    assert collect_by_key(
        funnel_df.where("metric_value <> 0"), "stage", "held", "metric_value"
    ) == {
        ("completed", False): 2,
        ("eligible", True): 10,
        ("not_eligible", False): -8,
        ("qualified", False): 8,
    }
    notes_df = StoredTable(spark, str(tmp_path / "notes")).read()
    assert collect_by_key(notes_df, "kind", "subject", "observed") == {
        ("SANITY", "eligible"): 1
    }
    assert (
        collect_by_key(queries.conversion_rates(spark, source_dir), "rate", "pct")[
            "form"
        ]
        == 200.0
    )


def test_cohort_tree_carries_outcomes_forward_when_no_consults_attended(spark, tables):
    history = [
        metric(1, "cohort", "trials", 30),
        metric(1, "cohort", "sub_qual", 7),
        metric(1, "cohort", "no_show_rate", 12.5, side="old"),
        stamp(1),
    ]
    tree_df = queries.cohort_tree(spark, tables(published_metrics=history))
    assert (tree_df.count(), tree_df.where("carried").count()) == (20, 10)
    assert_rows_equal(
        tree_df.where("NOT metric_value <=> 0"),
        [("sub_qual", "new", 7.0, True), ("no_show_rate", "old", 12.5, True)],
    )


def test_guard_replay_keeps_rejecting_sustained_drop(spark, tables):
    expected = [
        (None, None, "failed"),
        (100, 100, "accepted"),
        (49, 100, "held"),
        (49, 100, "held"),
        (None, 100, "failed"),
        (50, 50, "accepted"),
        (25, 25, "accepted"),
        (0, 25, "held"),
    ]
    pulls = [
        form_opens_pull(visits, pull_id=n) for n, (visits, *_) in enumerate(expected)
    ]
    replay_df = queries.opens_guard_replay(spark, tables(api_pulls=pulls)).drop(
        "segment"
    )
    assert_rows_equal(replay_df, [(n, *row) for n, row in enumerate(expected)])


def test_trend_restates_live_series_and_preserves_other_values(spark, tables):
    existing_rows = [
        trend_row("2026-07-19"),
        trend_row("2026-08-01", acr=None),
        trend_row("2026-08-01", side="old"),
        trend_row("2026-08-02"),
        trend_row("2027-02-01"),
    ]
    source_dir = tables(
        published_trend=existing_rows,
        users=[user(1)],
        product_events=[event(1, FORM_VIEWS[0], "2026-08-01")],
        form_responses=[response(submitted_at="2027-02-01")],
    )
    merged_df = queries.daily_trend(spark, source_dir)
    assert merged_df.count() == 2 * 171 + 1
    assert_rows_equal(
        merged_df.where("web > 0").select(
            "trend_date", "side", "op", "web", "ld", "el", "ac", "acr"
        ),
        [
            (day("2026-07-19"), "new", 9, 9, 9, 9, 9, 9),
            (day("2026-08-01"), "new", 1, 9, 0, 9, 1, None),
            (day("2026-08-01"), "old", 9, 9, 9, 9, 9, 9),
            (day("2026-08-02"), "new", 0, 9, 0, 9, 0, 9),
            (day("2027-02-01"), "new", 0, 9, 1, 9, 9, 9),
        ],
    )


def test_segment_trend_upsert_is_idempotent_and_preserves_overall_trend(
    spark, awkward, tmp_path
):
    for _ in range(2):
        queries.segment_trend_upsert(spark, awkward, store=str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    assert_rows_equal(table.read(2), collect_sorted_rows(table.read(1)))
    published_df = spark.read.parquet(f"{awkward}/published_trend.parquet")
    assert_rows_equal(
        table.read().where("segment = 'all'"),
        collect_sorted_rows(published_df.where("segment = 'all'")),
    )


def test_snapshots_skip_incomplete_runs_and_do_not_forward_fill(spark, tables):
    history = [
        *(
            metric(1, "quiz", name, value)
            for name, value in [("a", 1), ("b", 2), ("c", None)]
        ),
        metric(2, "quiz", "a", 99),
        *(metric(3, "quiz", "a", value) for value in (0.5, 1, float("nan"))),
        *(metric(3, "quiz", name, value) for name, value in [("c", 0), ("d", None)]),
        *(
            metric(4, "quiz", name, value)
            for name, value in [("a", 1), ("c", 0), ("d", None)]
        ),
        metric(5, "quiz", "a", 99),
        *map(stamp, (1, 3, 3, 4)),
    ]
    source_dir = tables(published_metrics=history)
    snapshot = collect_by_key(
        queries.last_snapshot(spark, source_dir), "run_id", "metric", "metric_value"
    )
    assert snapshot == {(4, "a"): 1, (4, "c"): 0, (4, "d"): None}
    assert_rows_equal(
        queries.snapshot_changes(spark, source_dir).drop("segment"),
        [(1, None, 3, 0, 0, True), (3, 1, 1, 1, 1, True), (4, 3, 0, 0, 0, False)],
    )


def test_key_check_reports_missing_and_duplicate_keys(spark, tables):
    required_rows = [
        metric(1, block, key, None)
        for block, keys in REQUIRED_KEYS.items()
        for key in keys
    ]
    modified_rows = [
        *required_rows[1:],
        required_rows[1],
        required_rows[0] | {"side": "old"},
    ]
    incomplete_run_row = metric(1, "funnel", "opened", 1, segment="north")
    violations_df = queries.snapshot_key_check(
        spark, tables(published_metrics=[*modified_rows, incomplete_run_row])
    )
    overall_df = violations_df.where("segment = 'all'")
    assert collect_by_key(overall_df, "metric", "found") == {
        "opened": 0,
        "completed": 2,
    }
    assert violations_df.where("segment = 'north' AND found = 0").count() == 33


def test_reconciliation_warns_only_when_both_tolerances_are_exceeded(spark, tables):
    cases = {(50, 52): False, (50, 53): True, (1000, 1020): False, (1000, 1021): True}
    history, trend = [], []
    for total, daily_sum in cases:
        overrides = {"segment": f"{total}/{daily_sum}"}
        history += [
            metric(1, "funnel", "completed", total, **overrides),
            stamp(1, **overrides),
        ]
        trend += [
            trend_row("2026-08-01", daily_sum, **overrides),
            trend_row("2026-07-19", **overrides),
        ]
    source_dir = tables(published_metrics=history, published_trend=trend)
    reconciliation_df = queries.snapshot_reconciliation(spark, source_dir)
    assert collect_by_key(reconciliation_df, "total", "daily_sum", "warn") == cases


def test_anomaly_detection_requires_one_week_of_history(spark, tables):
    views = [10, 10, 10, None, 10, 10, 10, 0, 4, 5, 20, 21]
    trend = [
        trend_row(DEFAULT_LAUNCH.start + timedelta(days=n), op=op)
        for n, op in enumerate(views)
    ]
    anomalies_df = queries.trend_anomalies(spark, tables(published_trend=trend))
    assert collect_by_key(anomalies_df, "observed", "baseline", "kind") == {
        (4, 10): "drop",
        (21, 10): "spike",
    }


def test_export_is_compact_ordered_utf8_json(spark, tables, tmp_path):
    description = 'Say "hola"\\\n\tmañana 📱/'
    source_dir = tables(
        campaigns=[
            campaign(1, journey_position=9),
            campaign(2, description=description),
        ],
        published_trend=[
            trend_row(d, 1, op=None) for d in ("2027-01-01", "2026-12-31")
        ],
    )
    export_dir = str(tmp_path / "export")
    payloads = collect_by_key(
        queries.dashboard_json_export(spark, source_dir, export_dir), "block", "payload"
    )

    expected_side = dict.fromkeys(SIDE_JSON_FIELDS, 1) | {"op": None}
    expected_trend = [
        {"d": d, "o": None, "n": expected_side} for d in ("2026-12-31", "2027-01-01")
    ]
    assert payloads["trend"] == json.dumps(expected_trend, separators=(",", ":"))
    expected_prefix = f'[{{"id":2,"n":"Campaign 2","d":{json.dumps(description, ensure_ascii=False)},"sent":0,'
    assert payloads["email"].startswith(expected_prefix)

    (part_file,) = Path(export_dir).glob("shard=*/part-*")
    records = [
        json.loads(line) for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    assert [record["payload"] for record in records] == [
        json.loads(payloads["email"]),
        expected_trend,
    ]
    assert (
        collect_by_key(read_payloads(spark, export_dir, "all"), "block", "payload")
        == payloads
    )
    assert read_payloads(spark, export_dir, "north").isEmpty()
