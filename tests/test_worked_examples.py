"""Report tests using small synthetic datasets and hand-calculated expected values."""

from funnelworks.dashboard import queries as dashboard
from funnelworks.ingest import queries as ingest
from funnelworks.plans import queries as reports
from funnelworks.plans.segmentation import SegmentationRequest
from funnelworks.plans.traffic import STEP_EVENTS
from tests.support.comparing import assert_rows_equal, collect_by_key
from tests.support.rows import (
    answer,
    at,
    campaign,
    campaign_pull,
    day,
    event,
    meeting,
    metric,
    form_opens_pull,
    prescription,
    profile,
    pull,
    response,
    event_series_pull,
    stamp,
    trend_row,
    trial,
    user,
    variable,
)

EARLIER_FETCH = {"fetched_at": "2027-01-01"}


def test_step_completion_and_eligibility_breakdown(spark, tables):
    steps = [(1, "reg_started", 1), (1, "reg_started", 1), (1, "reg_started", 2)]
    steps += [
        (2, "reg_started", 1),
        (1, "otp_sent", 1),
        (2, "otp_sent", 1),
        (2, "otp_verified", 1),
    ]
    entries = [variable("qualified", "yes"), answer("legal_age", False)]
    entries += [variable("bmi", bmi) for bmi in (20, 26.9, 27, 35)]
    data_dir = tables(
        users=[user(1)],
        api_pulls=[form_opens_pull(40)],
        form_responses=map(response, entries),
        product_events=[
            event(visitor, STEP_EVENTS[step], f"2026-08-0{n}")
            for visitor, step, n in steps
        ],
    )
    assert_rows_equal(
        dashboard.step_completion(spark, data_dir),
        [
            (1, "quiz", 40, 6),
            (2, "registration", 3, 1),
            (3, "otp", 2, 1),
            (4, "name", 0, 0),
        ],
    )
    counts = {
        "eligible": 1,
        "bmi_lt27": 2,
        "bmi_2729": 1,
        "contra": 0,
        "under18": 1,
        "pregnant": 0,
    }
    expected = [
        (position, *entry, 6) for position, entry in enumerate(counts.items(), start=1)
    ]
    assert_rows_equal(dashboard.eligibility_breakdown(spark, data_dir), expected)


def test_monthly_totals_and_freshness(spark, tables):
    counts = [
        ("07-19", "new", 99),
        ("07-20", "new", 4),
        ("07-31", "new", 5),
        ("07-21", "old", 6),
    ]
    counts += [("08-01", "new", None), ("08-02", "new", 2), ("08-09", "other", 99)]
    data_dir = tables(
        published_trend=[
            trend_row(f"2026-{date}", n, side=side) for date, side, n in counts
        ],
        published_metrics=[
            stamp(2),
            *(metric(run, "funnel", "trials", 1) for run in (1, 3, 3, 4)),
        ],
    )
    monthly_df = dashboard.trend_period_comparison(spark, data_dir).where(
        "measure = 'rx'"
    )
    assert_rows_equal(
        monthly_df.drop("segment", "measure"),
        [(day("2026-07-01"), 9, 6, 50.0), (day("2026-08-01"), 2, 0, None)],
    )
    expected_freshness = ("all", 2, at("2027-01-03 06:00"), 48, 2, 156, None)
    assert_rows_equal(
        dashboard.dashboard_freshness(spark, data_dir), [expected_freshness]
    )


def test_segmentation_deduplicates_events_and_counts_distinct_visitors_per_period(
    spark, tables
):
    ios = {"props": '{"platform":"ios","channel":"mail"}'}
    events = [event(1, "tap", f"2026-08-30 10:{minute}", **ios) for minute in (10, 50)]
    events += [
        events[0],
        event(1, "tap", "2026-08-31 00:00", props='{"platform":"android"}'),
    ]
    events += [
        event(None, "tap", "2026-09-01 00:00", props='{"platform":"ios","channel":7}')
    ]
    data_dir = tables(product_events=events)
    periods = [
        ("hour", "08-30 10:00", 2, 1),
        ("hour", "08-31", 1, 1),
        ("hour", "09-01", 1, 0),
        ("day", "08-30", 2, 1),
        ("day", "08-31", 1, 1),
        ("day", "09-01", 1, 0),
        ("week", "08-24", 2, 1),
        ("week", "08-31", 2, 1),
        ("month", "08-01", 3, 1),
        ("month", "09-01", 1, 0),
    ]
    expected = [
        (unit, "tap", at(f"2026-{start}"), *counts) for unit, start, *counts in periods
    ]
    assert_rows_equal(reports.event_segmentation(spark, data_dir), expected)
    assert_rows_equal(
        reports.event_property_segmentation(spark, data_dir),
        [
            (day("2026-08-30"), "tap", "mail", 2, 1),
            (day("2026-09-01"), "tap", None, 1, 0),
        ],
    )


def test_segmentation_requests_respect_date_range_and_prevent_sql_injection(
    spark, tables
):
    sql_payload = "x' OR '1'='1"
    props_json = '{"a`b":{"c":"%"},"A`B":"top"}'
    events = [
        event(1, sql_payload, f"2026-08-0{n}", props=props_json)
        for n in (1, 2, 3, 4, 5)
    ]
    events += [
        event(2, sql_payload, "2026-08-03", props=text)
        for text in (props_json[:-1], '{"a`b":"%"}')
    ]
    date_range = day("2026-08-02"), day("2026-08-04")
    requests = [
        SegmentationRequest(
            sql_payload,
            *date_range,
            "week",
            "unique",
            {"props.a`b.c": "%", "props.A`B": "top"},
        ),
        SegmentationRequest(
            sql_payload, *date_range, "month", filters={"segment": "north"}
        ),
        SegmentationRequest(sql_payload, *date_range, filters={"props.a`b": "%"}),
    ]
    result_df = reports.segmentation_requests(
        spark, tables(product_events=events), requests=requests
    )
    counts = [(1, "07-27", 1), (1, "08-03", 1), (2, "08-01", 5)]
    counts += [(3, "08-02", 0), (3, "08-03", 1), (3, "08-04", 0)]
    assert_rows_equal(
        result_df,
        [(request_id, at(f"2026-{start}"), n) for request_id, start, n in counts],
    )


def test_weekly_retention_and_step_transitions(spark, tables):
    visits = [
        (1, "home", 3),
        (1, "cart", 9),
        (1, "home", 17),
        (2, "home", 4),
        (3, "cart", 10),
    ]
    data_dir = tables(
        product_events=[
            event(visitor, name, f"2026-08-{n:02}") for visitor, name, n in visits
        ]
    )
    first_week = day("2026-08-03")
    second_week = day("2026-08-10")
    assert_rows_equal(
        reports.weekly_visitor_retention(spark, data_dir),
        [
            (first_week, 0, 2, 2, 1.0),
            (first_week, 2, 1, 2, 0.5),
            (second_week, 0, 1, 1, 1.0),
        ],
    )
    transitions = [("home", "cart", 1, 1, 1 / 3), ("home", None, 2, 2, 2 / 3)]
    transitions += [("cart", "home", 1, 1, 0.5), ("cart", None, 1, 1, 0.5)]
    assert_rows_equal(reports.step_transitions(spark, data_dir), transitions)


def test_source_integrity_audit_counts_all_violations(spark, tables):
    emails = ["a@mail.example", "A@mail.example", " b@mail.example", "", "", None]
    data_dir = tables(
        users=[user(n, email=email) for n, email in enumerate(emails)],
        subscriptions=[
            trial(0, created_at="2026-07-31"),
            trial(0, created_at=None),
            trial(9),
        ],
        meetings=[
            meeting("A@MAIL.example", state=None),
            meeting(
                "b@mail.example", state="Scheduled", user_no_show_at="2026-08-05 10:00"
            ),
            meeting(None, user_no_show_at="2026-08-05 09:59"),
        ],
        prescriptions=[prescription(None), prescription(1)],
        health_profiles=[
            *(profile(user_id, None) for user_id in (0, 0, 1, None, None)),
            profile(1, None, deleted_at="2026-09-01"),
        ],
    )
    violations = {
        ("users", 6): {"email_missing": 3, "email_padded": 1, "email_shared": 2},
        ("subscriptions", 3): {"user_unknown": 1, "before_signup": 1},
        ("meetings", 3): {
            "email_unknown": 2,
            "state_unknown": 2,
            "no_show_before_start": 1,
        },
        ("prescriptions", 2): {"user_unknown": 1},
        ("device_tokens", 0): {"user_unknown": 0},
        ("health_profiles", 6): {"user_unknown": 2, "several_live": 2},
    }
    expected = [
        (table, *check, row_count)
        for (table, row_count), checks in violations.items()
        for check in checks.items()
    ]
    assert_rows_equal(reports.source_integrity_audit(spark, data_dir), expected)


def test_ingest_uses_latest_valid_api_response(spark, tables):
    platforms = [{"unique_visits": 5}, {}, {"unique_visits": 7}]
    pulls = [
        form_opens_pull(99, pull_id=1, **EARLIER_FETCH),
        pull(
            "form_insights",
            {"form": {"platforms": platforms}},
            pull_id=2,
            **EARLIER_FETCH,
        ),
        form_opens_pull(None),
        event_series_pull(
            "tap", {"2026-08-01": 4, "2026-08-02": 5}, pull_id=6, **EARLIER_FETCH
        ),
        event_series_pull(
            "tap", {"2026-08-01": 0, "2026-08-02": None, "2026-8-3": 1}, pull_id=5
        ),
        campaign_pull(1, {"sent": [3, None, 4], "opened": []}, pull_id=7),
    ]
    data_dir = tables(api_pulls=pulls)
    opens = ("all", 2, at("2027-01-01"), 12, True)
    assert_rows_equal(ingest.form_insights_ingest(spark, data_dir), [opens])
    assert_rows_equal(
        ingest.event_series_ingest(spark, data_dir),
        [
            ("all", "tap", day("2026-08-01"), 0, 5),
            ("all", "tap", day("2026-08-02"), 5, 6),
        ],
    )
    sent = [
        (7, "sent", n, "all", 1, day(f"2027-01-0{4 - n}"), [4, None, 3][n])
        for n in range(3)
    ]
    assert_rows_equal(ingest.campaign_series_ingest(spark, data_dir), sent)


def test_duplicate_json_keys_resolve_to_last_value(spark, tables):
    campaign_bodies = [
        '{"x":1,"x":2,"data":7,"metric":{"series":{"sent":[3]}}}',
        '{"x":1,"x":2,"metric":{"series":{"sent":[3],"bounced":"n/a"}}}',
        '{"metric":{"series":{"sent":[1,2],"sent":[5,6]}}}',
    ]
    series_body = (
        '{"data":{"values":{"a":{"2026-08-01":1},"a":{"2026-08-02":2,"2026-08-02":3}}}}'
    )
    pulls = [
        pull("campaign_metrics", body, campaign_id=n)
        for n, body in enumerate(campaign_bodies)
    ] + [
        pull("event_series", series_body),
        pull(
            "form_pages", '{"items":7,"items":[{"token":"a","token":"b","answers":1}]}'
        ),
        pull(
            "form_insights",
            '{"form":{"platforms":[{"unique_visits":"?","unique_visits":8}]}}',
        ),
    ]
    data_dir = tables(api_pulls=pulls, campaigns=map(campaign, range(3)))
    assert_rows_equal(
        ingest.api_pull_validation(spark, data_dir).select("outcome"), [("ok",)] * 6
    )
    totals_df = reports.campaign_report(spark, data_dir).select(
        "campaign_id", "sent", "ok"
    )
    assert_rows_equal(totals_df, [(0, 3, True), (1, 3, True), (2, 11, True)])
    daily_counts = collect_by_key(
        ingest.campaign_series_ingest(spark, data_dir), "campaign_id", "days_back", "n"
    )
    assert daily_counts == {(0, 0): 3, (1, 0): 3, (2, 0): 6, (2, 1): 5}
    assert collect_by_key(ingest.event_series_ingest(spark, data_dir), "day", "n") == {
        day("2026-08-02"): 3
    }
    assert_rows_equal(
        ingest.form_pages_ingest(spark, data_dir).select("token"), [("b",)]
    )
    assert collect_by_key(
        ingest.form_insights_ingest(spark, data_dir), "segment", "opened"
    ) == {"all": 8}


def test_campaign_report_and_refresh_notes_are_scoped_per_segment(spark, tables):
    data_dir = tables(
        users=[user(1)],
        campaigns=[campaign(1)],
        api_pulls=[
            campaign_pull(1, {"sent": [99]}),
            campaign_pull(1, {"sent": [2, 3]}, segment="north"),
            form_opens_pull(None, segment="north"),
        ],
        published_metrics=[
            metric(1, "funnel", "trials", 8, segment="old"),
            stamp(1, segment="old"),
        ],
    )
    totals_df = dashboard.segment_campaign_report(spark, data_dir).select(
        "segment", "sent", "ok"
    )
    assert_rows_equal(totals_df, [("north", 5, True), ("old", 0, False)])
    assert_rows_equal(
        dashboard.segment_refresh_notes(spark, data_dir).drop("message"),
        [
            ("north", "SOURCE", "form_insights", 1, 0, "try later"),
            ("old", "SANITY", "trials", 0, 8, None),
            ("old", "INVARIANT", "trials", 0, 8, None),
        ],
    )
