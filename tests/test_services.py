"""Tests for reports on external API responses. All responses, valid or malformed, are synthetic."""

from funnelworks.plans import queries
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW
from tests.support.comparing import assert_rows_equal, collect_by_key
from tests.support.rows import at, campaign, campaign_pull, day, form_opens_pull, pull

EARLIER_FETCH = {"fetched_at": "2027-01-01"}


def test_campaign_totals_use_latest_pull_and_isolate_failures(spark, tables):
    cases = [
        ({"sent": [None, 500] + [1] * 45, "opened": [2, 3]}, (45, 5, True)),
        ({"sent": [0, 0], "attempted": [4, 5]}, (9, 0, True)),
        ({"sent": [0, 1], "attempted": [None], "bounced": ["many"]}, (1, 0, True)),
        ({"sent": None, "opened": 7}, (0, 0, True)),
        ({"attempted": [None], "opened": [1]}, (0, 0, False)),
        ({"sent": [3], "opened": [1, "2"]}, (0, 0, False)),
        ({"sent": [3], "opened": [1.5]}, (0, 0, False)),
        ([[3]], (0, 0, False)),
    ]
    pulls = [campaign_pull(n, series) for n, (series, _) in enumerate(cases)]
    older_pulls = [
        campaign_pull(n, {"sent": [99]}, **EARLIER_FETCH) for n in range(len(cases))
    ]
    unrelated_pulls = [
        campaign_pull(8, {"sent": [99]}, segment="north"),
        campaign_pull(77, {"sent": [99]}),
    ]
    data_dir = tables(
        campaigns=map(campaign, range(8, -1, -1)),
        api_pulls=pulls + older_pulls + unrelated_pulls,
    )
    report_rows = queries.campaign_report(spark, data_dir).collect()
    totals = [(row.sent, row.opened, row.ok) for row in report_rows]
    assert totals == [*(expected for _, expected in cases), (0, 0, False)]


def test_failed_pulls_fall_back_to_last_successful_pull(spark, tables):
    pulls = [
        campaign_pull(1, None, pull_id=1),
        campaign_pull(1, {"sent": [4]}, pull_id=2),
        campaign_pull(1, {"sent": [9]}, pull_id=3, http_status=500),
        campaign_pull(1, {"sent": [7]}, pull_id=4, **EARLIER_FETCH),
        *(campaign_pull(2, None) for _ in range(2)),
        campaign_pull(None, {"sent": [1]}),
    ]
    totals_df = queries.campaign_last_good(spark, tables(api_pulls=pulls))
    actual_df = totals_df.select("campaign_id", "pull_id", "sent", "failures_since")
    assert_rows_equal(actual_df, [(1, 2, 4, 1), (2, None, 0, 2)])


def test_weekly_rates_deduplicate_days_across_pulls(spark, tables):
    series = {
        "attempted": [10, 20],
        "sent": [0, 16],
        "delivered": [5, 8],
        "opened": [1, 2],
    }
    data_dir = tables(api_pulls=[campaign_pull(1, series), campaign_pull(1, series)])
    rates_df = queries.campaign_weekly_rates(spark, data_dir)
    assert_rows_equal(
        rates_df.select("week", "sent", "delivery_pct", "open_pct"),
        [(day("2026-12-28"), 10, 50.0, 20.0), (day("2027-01-04"), 16, 50.0, 25.0)],
    )


def test_pulled_traffic_sums_form_view_aliases_and_deduplicates_pulls(spark, tables):
    def make_event_pull(event_name: str, count: int, **overrides) -> dict:
        values = {event_name: {"2026-07-19": count, "2026-07-23": count}}
        return pull("event_series", {"data": {"values": values}}, **overrides)

    pulls = [
        make_event_pull(FORM_VIEWS[0], 3),
        make_event_pull(FORM_VIEWS[1], 4),
        make_event_pull(SITE_VIEW, 20),
    ]
    data_dir = tables(
        api_pulls=[*pulls, make_event_pull(SITE_VIEW, 50, **EARLIER_FETCH)]
    )
    traffic_df = queries.pulled_traffic_daily(spark, data_dir).select(
        "day", "op", "web", "otp_sent"
    )
    assert_rows_equal(traffic_df, [(day("2026-07-23"), 7, 20, None)])


def test_outage_spans_first_failure_to_next_success(spark, tables):
    visits = [5, None, None, 6, None]
    pulls = [
        form_opens_pull(n, fetched_at=f"2027-01-0{d}")
        for d, n in enumerate(visits, start=1)
    ]
    data_dir = tables(
        api_pulls=[*pulls, form_opens_pull(1, segment="north", fetched_at="2027-01-03")]
    )
    outages = collect_by_key(
        queries.pull_outages(spark, data_dir), "started_at", "failures", "hours"
    )
    assert outages == {(at("2027-01-02"), 2): 48.0, (at("2027-01-05"), 1): None}
