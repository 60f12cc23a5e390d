"""Tests for ingestion writes, quarantining and rewrites. All malformed responses are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelworks.definitions import definition
from funnelworks.ingest import queries
from funnelworks.ingest.events import DailyEventCounts, EventLog
from funnelworks.sources.stored import StoredTable
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
)
from tests.support.rows import (
    add_file,
    answer,
    campaign_pull,
    day,
    event,
    make_df,
    pull,
    response,
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def get_partition_days(partition_paths) -> set[str]:
    return {Path(path).name.removeprefix("day=") for path in partition_paths}


@pytest.mark.parametrize(
    "job",
    [
        queries.form_pages_ingest,
        queries.form_responses_upsert,
        queries.event_series_ingest,
        queries.campaign_history_upsert,
    ],
    ids=lambda job: job.__name__,
)
def test_overlapping_out_of_order_batches_match_full_load(
    spark, awkward, tmp_path, store, job
):
    pulls = pq.read_table(f"{awkward}/api_pulls.parquet")
    for batch_id, batch in enumerate([pulls[250:], pulls[:300], pulls[100:400]]):
        data_dir = str(tmp_path / f"load-{batch_id}")
        add_file(data_dir, "api_pulls", batch)
        add_file(
            data_dir,
            "form_responses",
            pq.read_table(f"{awkward}/form_responses.parquet"),
        )
        stored_df = job(spark, data_dir, store=store)
    assert_matches_sql(stored_df, awkward, definition(job.__name__))


def test_invalid_responses_are_quarantined_once_with_raw_body(spark, tables, store):
    cases = [
        ({"http_status": None}, "no_reply", True),
        ({"http_status": 429}, "http_error", True),
        ({"http_status": 404, "error_text": "é" * 500}, "http_error", False),
        ({"body": ""}, "empty", False),
        ({"body": " "}, "not_json", False),
        ({"body": '{"items":[]}]'}, "not_json", False),
        ({"body": '{"items":{}}'}, "no_data", False),
        ({"body": '{"Items":[]}'}, "no_data", False),
        ({"endpoint": "unknown"}, "no_data", False),
        ({"body": ' {"form":1,"items":[7]} '}, "ok", False),
        ({"body": '{"items":[{"token":"a","token":"b"}]}'}, "ok", False),
    ]
    base_pull = pull("form_pages", {"items": []})
    pulls = [
        base_pull | {"pull_id": n} | overrides
        for n, (overrides, *_) in enumerate(cases)
    ]
    for _ in range(2):
        validated_df = queries.api_pull_validation(
            spark, tables(api_pulls=pulls), store
        )

    expected = [(n, *result) for n, (_, *result) in enumerate(cases)]
    assert_rows_equal(validated_df.select("pull_id", "outcome", "retryable"), expected)
    assert collect_by_key(validated_df, "pull_id", "error")[2] == "é" * 140
    assert_rows_equal(
        StoredTable(spark, f"{store}/quarantine").read().select("body", "outcome"),
        [(pulls[n]["body"], outcome) for n, outcome, _ in expected if outcome != "ok"],
    )


def test_form_pages_ingest_preserves_nested_answers_and_item_index(
    spark, tables, store
):
    items = [
        response(submitted_at="2026-07-01"),
        None,
        response(answer("pills", ["a"])),
    ]
    pulls = [
        pull("form_pages", {"items": items}),
        pull("form_pages", '{"items":[', pull_id=5),
    ]
    row = collect_single_row(
        queries.form_pages_ingest(spark, tables(api_pulls=pulls), store=store)
    )
    assert (row["item_index"], row["answer_count"], row["variable_count"]) == (2, 1, 0)
    responses_df = StoredTable(spark, f"{store}/responses").read()
    assert_rows_equal(responses_df.select("answers.choices.labels"), [([["a"]],)])
    quarantine_df = StoredTable(spark, f"{store}/quarantine").read()
    assert collect_by_key(quarantine_df, "pull_id", "outcome") == {5: "not_json"}


def test_response_upsert_replaces_entire_record_with_latest_item(spark, tables):
    items = [response(token="b", segment="early"), response(token="b", segment=None)]
    data_dir = tables(
        form_responses=[response(token=token) for token in "aab"],
        api_pulls=[
            pull(
                "form_pages", {"items": [*items, response(token="c"), {"token": None}]}
            )
        ],
    )
    assert_rows_equal(
        queries.form_responses_upsert(spark, data_dir).select(
            "token", "action", "segment"
        ),
        [("a", "kept", "north"), ("b", "replaced", None), ("c", "inserted", "north")],
    )


def test_campaign_history_upsert_overwrites_with_zero_but_not_null(spark, tables):
    pulls = [
        campaign_pull(1, {"sent": [0, None, 4]}),
        campaign_pull(1, {"sent": [1, 2, 3]}, fetched_at="2027-01-03"),
    ]
    history_df = queries.campaign_history_upsert(spark, tables(api_pulls=pulls))
    sent_by_day = collect_by_key(history_df, "day", "sent")
    assert sent_by_day == {
        day(f"2027-01-0{d}"): n for d, n in enumerate([1, 0, 3, 4], start=1)
    }


def test_event_load_deduplicates_partitions_by_day_and_writes_only_new_rows(
    spark, store
):
    duplicate = event(1, "view", "2026-08-01")
    invalid = [event(1, None, None), event(1, "", "2026-08-02")]
    log = EventLog(spark, store)
    first_batch = [duplicate, duplicate, event(1, "view", "1999-12-31"), *invalid]
    log.load(make_df(spark, "product_events", first_batch))
    log.load(
        make_df(
            spark,
            "product_events",
            [duplicate, event(2, "view", "2026-08-01"), *invalid],
        )
    )

    assert get_partition_days(log.loaded.folders()) == {"1999-12-31", "2026-08-01"}
    assert get_partition_days(
        set(log.loaded.folders()) - set(log.loaded.folders(1))
    ) == {"2026-08-01"}
    assert set(log.loaded.folders()) > set(log.loaded.folders(1))
    assert spark.read.parquet(f"{store}/events/data").count() == 3
    assert_rows_equal(
        log.summary(),
        [
            ("loaded", day("1999-12-31"), 1, 0),
            ("loaded", day("2026-08-01"), 2, 1),
            ("no_name", day("2026-08-02"), 1, 0),
            ("no_time", None, 1, 0),
        ],
    )


def test_incremental_event_loads_match_full_load(spark, awkward, tmp_path, store):
    events = pq.read_table(f"{awkward}/product_events.parquet")
    for batch in (events[:1500], events[1500:], events[:0]):
        add_file(tmp_path, "product_events", batch)
        summary_df = queries.product_events_load(spark, str(tmp_path), store)
    assert_matches_sql(summary_df, awkward, definition("product_events_load"))


def test_response_upsert_writes_only_items_from_new_pages(spark, tables, store):
    data_dir = tables(form_responses=[response(token=token) for token in "abc"])
    queries.form_responses_upsert(spark, data_dir, store)
    add_file(
        data_dir, "api_pulls", [pull("form_pages", {"items": [response(token="b")]})]
    )
    for _ in range(2):
        merged_df = queries.form_responses_upsert(spark, data_dir, store)
    assert collect_by_key(merged_df, "token", "action") == {
        "a": "kept",
        "b": "replaced",
        "c": "kept",
    }
    assert spark.read.parquet(f"{store}/data").count() == 3 + 1


def test_late_events_restate_only_affected_days_without_double_counting_visitors(
    spark, tables, store
):
    events = [
        event(1, "view", "2026-08-01 10:00", received_at="2026-08-02 05:59"),
        event(1, "view", "2026-08-01 11:00", received_at="2026-08-02 06:00"),
        event(1, "click", "2026-08-01 12:00"),
        event(2, "view", "2026-08-02 10:00"),
        event(None, "view", "2026-08-03 10:00", received_at="2026-09-01"),
    ]
    day1, day2, day3 = (day(f"2026-08-0{n}") for n in (1, 2, 3))
    changes_df = queries.late_event_restatement(
        spark, tables(product_events=events), store=store
    )
    assert_rows_equal(
        changes_df, [(day1, "view", 1, 1, 2, 1), (day3, "view", 0, 0, 1, 0)]
    )

    table = DailyEventCounts(spark, store).table
    assert get_partition_days(set(table.folders()) & set(table.folders(1))) == {
        "2026-08-02"
    }
    assert collect_by_key(table.read(), "day", "event_name", "events") == {
        (day1, "view"): 2,
        (day1, "click"): 1,
        (day2, "view"): 1,
        (day3, "view"): 1,
    }
