"""The streaming jobs reach the batch result whatever the arrival order, batches and stops."""

import os
import time
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from funnelworks import Sources
from funnelworks.dashboard.refresh import refresh
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.store import RUN_TABLES, DashboardStore
from funnelworks.definitions import definition
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.plans.traffic import SITE_VIEW, STEP_EVENTS
from funnelworks.runtime import get_checkpoint_dir
from funnelworks.sources.files import CommitLog
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.stored import StoredTable
from funnelworks.streaming import queries
from funnelworks.streaming.builders import make_incremental_builders
from funnelworks.streaming.counts import EventTrend
from funnelworks.streaming.landing import LANDED_TABLES
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
    collect_sorted_rows,
)
from tests.support.rows import (
    AS_OF,
    add_file,
    at,
    change,
    day,
    event,
    meeting,
    trial,
    user,
)

# Each job with the tables that it reads as streams, and the number of tables that a batch writes.
JOBS = [
    (queries.stream_event_trend, ["product_events"], 2),
    (queries.stream_lead_buckets, ["form_responses"], 2),
    (queries.stream_first_meetings, ["meetings"], 1),
    (queries.stream_trial_members, ["subscriptions", "meetings"], 2),
    (queries.stream_subscription_history, ["subscription_changes"], 1),
    (queries.stream_otp_verification, ["product_events"], 2),
    (queries.stream_campaign_totals, ["api_pulls"], 1),
]


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def simulate_arrivals(source: str, folder: Path, streamed, waves: int):
    """Copy the tables to ``folder``, the streamed ones shuffled and in waves; yield after each."""
    contents = {table: pq.read_table(f"{source}/{table}.parquet") for table in SCHEMAS}
    for table in SCHEMAS.keys() - streamed:
        add_file(folder, table, contents[table])
    for wave in range(waves):
        for table in streamed:
            size = len(contents[table])
            shuffled = Random(0).sample(range(size), size)
            add_file(folder, table, contents[table].take(shuffled[wave::waves]))
        yield wave


def fail_after_commits(patch, allowed: int) -> None:
    """Stage a crash: let so many tables take the batch, and fail from the last of them on."""
    commit, attempts = CommitLog.commit, count(1)

    def commit_or_stop(log, version, **content):
        attempt = next(attempts)
        if attempt <= allowed:
            commit(log, version, **content)
        if attempt >= allowed:
            raise OSError("staged stop")

    patch.setattr(CommitLog, "commit", commit_or_stop)


@pytest.mark.parametrize(
    ("job", "streamed", "kept"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_shuffled_arrivals_with_a_stop_at_every_point_give_the_batch_result(
    spark, awkward, tmp_path, store, monkeypatch, job, streamed, kept
):
    for wave in simulate_arrivals(awkward, tmp_path, streamed, waves=kept + 1):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            fail_after_commits(patch, allowed=wave)
            job(spark, str(tmp_path), store=store)
        job(spark, str(tmp_path), store=store)
    with_nothing_new = job(spark, str(tmp_path), store=store)
    assert_matches_sql(with_nothing_new, awkward, definition(job.__name__))


def test_landing_stores_every_row_once_across_runs_and_a_stop(
    spark, awkward, tmp_path, store
):
    folder = str(tmp_path)
    waves = simulate_arrivals(awkward, tmp_path, LANDED_TABLES, waves=2)
    next(waves)
    (file,) = tmp_path.glob("meetings.parquet/*")
    whole = file.read_bytes()
    # Damage that is made up for the test: the file is cut off, and later repaired.
    file.write_bytes(whole[:100])
    with pytest.raises(StreamingQueryException):
        queries.stream_landing_refresh(spark, folder, store=store)
    assert not Path(store, "dashboards").exists()
    landed_first = set(Path(store).glob("tables/users/*.parquet"))

    file.write_bytes(whole)
    next(waves)
    published = queries.stream_landing_refresh(spark, folder, store=store)
    assert_matches_sql(published, awkward, definition("daily_refresh"))
    assert landed_first < set(Path(store).glob("tables/users/*.parquet"))
    for table in LANDED_TABLES:
        landed = spark.read.parquet(f"{store}/tables/{table}")
        assert landed.count() == len(pq.read_table(f"{awkward}/{table}.parquet"))


def test_incremental_runs_publish_what_full_runs_do(spark, awkward, tmp_path, store):
    incremental = DashboardStore(spark, store)
    full = DashboardStore(spark, f"{store}-full")
    for wave in simulate_arrivals(
        awkward, tmp_path, ["product_events", "form_responses"], waves=2
    ):
        tables = Sources(spark, str(tmp_path))
        launch = Launch(as_of=DEFAULT_LAUNCH.as_of + timedelta(days=wave))
        builders = make_incremental_builders(tables, store, launch, Scope.SEGMENTS)
        run = refresh(tables, incremental, launch, Scope.SEGMENTS, stand_ins=builders)
        expected = refresh(tables, full, launch, Scope.SEGMENTS)
    for table in RUN_TABLES:
        assert_rows_equal(run.read(table), collect_sorted_rows(expected.read(table)))


def test_a_file_that_arrives_with_an_old_time_stamp_is_not_skipped(
    spark, tables, store
):
    folder = tables(product_events=[event(1, SITE_VIEW, "2026-08-01")])
    queries.stream_event_trend(spark, folder, store=store)
    add_file(folder, "product_events", [event(2, SITE_VIEW, "2026-08-01")])
    a_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        max(Path(folder).glob("product_events.parquet/*")), (a_year_ago, a_year_ago)
    )
    assert (
        collect_single_row(queries.stream_event_trend(spark, folder, store=store))["n"]
        == 2
    )


def test_an_older_meeting_moves_its_person_to_an_earlier_day(spark, tables, store):
    folder = tables(users=[user(1)], meetings=[meeting(1, state="canceled")])
    before = queries.stream_first_meetings(spark, folder, store=store)
    add_file(
        folder,
        "meetings",
        [meeting(1, created_at="2026-08-01", starts_at="2026-08-01")],
    )
    after = queries.stream_first_meetings(spark, folder, store=store)
    assert_rows_equal(before, [(day("2026-08-03"), 1, 0)])
    assert_rows_equal(after, [(day("2026-08-01"), 1, 1)])


def test_a_meeting_may_come_first_and_an_older_trial_last(spark, tables, store):
    folder = tables(users=[user(1)], meetings=[meeting(1)])
    assert queries.stream_trial_members(spark, folder, store=store).isEmpty()
    for arrival in (trial(1, id=5), trial(1, id=6, created_at="2026-07-21")):
        add_file(folder, "subscriptions", [arrival])
        member = collect_single_row(
            queries.stream_trial_members(spark, folder, store=store)
        )
        assert (member["subscription_id"], member["bucket"]) == (5, "seen")


def test_a_user_may_arrive_after_their_trial_and_meeting_and_may_leave(
    spark, tables, tmp_path
):
    folder = tables(subscriptions=[trial(1)], meetings=[meeting(1)])

    def counted() -> list[int]:
        jobs = queries.stream_trial_members, queries.stream_first_meetings
        return [
            job(spark, folder, store=str(tmp_path / job.__name__)).count()
            for job in jobs
        ]

    assert counted() == [0, 0]
    add_file(folder, "users", [user(1)])
    assert counted() == [1, 2]
    max(Path(folder).glob("users.parquet/*")).unlink()
    assert counted() == [0, 0]


def test_late_changes_split_move_and_join_stored_periods(spark, tables, store):
    folder = tables(subscription_changes=[change(2, True, "2026-08-01")])

    def periods_after(*changes: tuple[bool, int]) -> list[tuple]:
        arrival = [change(1, active, f"2026-08-0{n}") for active, n in changes]
        add_file(folder, "subscription_changes", arrival)
        stored = queries.stream_subscription_history(spark, folder, store)
        days = "day(valid_from)", "day(valid_to)", "active"
        return collect_sorted_rows(
            stored.where("subscription_id = 1").selectExpr(*days)
        )

    assert periods_after((True, 2), (True, 8)) == [(2, None, True)]
    assert periods_after((False, 5), (True, 1)) == [
        (1, 5, True),
        (5, 8, False),
        (8, None, True),
    ]
    assert periods_after((True, 5)) == [(1, None, True)]
    written = spark.read.parquet(f"{store}/periods/data")
    assert written.where("subscription_id = 2").count() == 1


def test_an_unsuitable_set_up_fails_before_anything_is_published(
    spark, tables, tmp_path, store
):
    sources = Sources(spark, tables(product_events=[event(1, SITE_VIEW, "2026-08-01")]))
    StoredTable(spark, loaded := str(tmp_path / "loaded")).replace(
        sources.product_events
    )
    with pytest.raises(ValueError, match="plain Parquet"):
        make_incremental_builders(
            sources.replacing(product_events=loaded), store, DEFAULT_LAUNCH, Scope.EVERY
        )

    missing = sources.replacing(product_events=f"{loaded}-nowhere")
    builders = make_incremental_builders(missing, store, DEFAULT_LAUNCH, Scope.EVERY)
    with pytest.raises(ValueError, match="spring_flow"):
        make_incremental_builders(
            missing, store, Launch(flow="spring_flow"), Scope.EVERY
        )
    run = refresh(
        missing,
        DashboardStore(spark, store),
        DEFAULT_LAUNCH,
        Scope.EVERY,
        stand_ins=builders,
    )
    assert (run.version, run.failed_builders) == (1, ("traffic",))


def test_a_resumed_stream_reports_as_of_its_new_moment(spark, tables, tmp_path):
    folder = tables(
        users=[user(1)],
        subscriptions=[trial(1)],
        meetings=[meeting(1, starts_at=AS_OF)],
        product_events=[event(1, SITE_VIEW, "2027-01-06")],
    )

    def report(launch) -> tuple:
        def run(job):
            return job(spark, folder, launch, str(tmp_path / job.__name__))

        bucket = collect_single_row(run(queries.stream_trial_members))["bucket"]
        consults = run(queries.stream_first_meetings).where("md > 0")
        return bucket, consults.count(), run(queries.stream_event_trend).count()

    assert report(DEFAULT_LAUNCH) == ("scheduled", 0, 0)
    assert report(Launch(as_of=at("2027-01-06 06:00"))) == ("seen", 1, 1)


def test_a_stream_refuses_to_resume_for_another_flow(spark, empty, store):
    queries.stream_event_trend(spark, empty, store=store)
    with pytest.raises(ValueError, match="spring_flow"):
        queries.stream_event_trend(spark, empty, Launch(flow="spring_flow"), store)


def test_a_verification_serves_codes_across_the_turn_of_the_week(spark, tables, store):
    sent = STEP_EVENTS["otp_sent"]
    verified = STEP_EVENTS["otp_verified"]
    folder = tables(product_events=[event(1, verified, "2026-08-03 00:05")])
    queries.stream_otp_verification(spark, folder, store)
    codes = [event(1, sent, f"2026-08-02 23:5{n}", event_id=n) for n in (4, 5, 9)]
    add_file(folder, "product_events", codes)
    before = queries.stream_otp_verification(spark, folder, store)
    add_file(
        folder, "product_events", [event(1, verified, "2026-08-02 23:55"), codes[2]]
    )
    after = queries.stream_otp_verification(spark, folder, store)

    late = at("2026-08-03 00:05")
    early = at("2026-08-02 23:55")
    assert collect_by_key(before, "event_id", "verified_at") == {
        4: None,
        5: late,
        9: late,
    }
    assert collect_by_key(after, "event_id", "verified_at") == {
        4: early,
        5: early,
        9: late,
    }


def test_a_running_stream_follows_arrivals_and_leaves_no_intermediates(
    spark, tables, store
):
    working = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    before = set(working.glob("intermediate-*"))
    folder = tables()
    job = EventTrend(spark, store, DEFAULT_LAUNCH)
    running = job.start(
        Sources(spark, folder).stream("product_events"), every="100 milliseconds"
    )
    try:
        for visitors, expected in [((1, 1), 1), ((1, 2), 2)]:
            views = [event(visitor, SITE_VIEW, "2026-08-01") for visitor in visitors]
            add_file(folder, "product_events", views)
            running.processAllAvailable()
            assert collect_single_row(job.result())["n"] == expected
    finally:
        running.stop()
    assert set(working.glob("intermediate-*")) == before
