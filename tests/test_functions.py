"""Tests for the column expression helpers."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from funnelworks import Launch
from funnelworks.functions import numbers, rules, times
from tests.support.rows import at, day, make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema: str, *rows) -> list:
        df = make_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_rate_pct_rounds_half_to_even_and_treats_zero_denominator_as_one(evaluate):
    ratios = [(1, 16), (3, 16), (23, 80), (5, 0), (0, 0), (None, 3)]
    rates = evaluate(numbers.rate_pct("a", "b"), "a bigint, b bigint", *ratios)
    assert rates == [6.2, 18.8, 28.8, 500.0, 0.0, None]


def test_rate_pct_matches_python_rounding_for_small_ratios(evaluate):
    ratios = [(a, b) for a in range(160) for b in range(1, 161)]
    rates = evaluate(numbers.rate_pct("a", "b"), "a bigint, b bigint", *ratios)
    assert rates == [round(a / b * 1000) / 10 for a, b in ratios]


def test_clamped_residual_propagates_nulls(evaluate):
    residuals = evaluate(
        numbers.residual("a", "b", floor=0), "a int, b int", (5, 2), (2, 5), (None, 1)
    )
    assert residuals == [3, 0, None]


def test_finite_or_null_replaces_nan_and_infinity(evaluate):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(numbers.finite_or_null("x"), "x double", *values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_first_match_respects_rule_order_and_treats_null_as_false(evaluate):
    label = rules.first_match({"big": col("x") > 9, "positive": col("x") > 0}, "rest")
    assert evaluate(label, "x int", 10, 1, 0, None) == [
        "big",
        "positive",
        "rest",
        "rest",
    ]


def test_has_real_selection_detects_choice_alongside_none_option(evaluate):
    selections = [
        ["None"],
        ["None of them"],
        ["None", "Asthma"],
        ["none"],
        [None],
        [],
        None,
    ]
    actual = evaluate(
        rules.has_real_selection("x", ["None"]), "x array<string>", *selections
    )
    assert actual == [False, False, True, True, True, False, False]


def test_parse_iso_date_part_ignores_offsets_and_requires_full_date(evaluate):
    valid = ["2026-08-01T23:30:00-09:00", "2026-08-01", "2026-08-01, roughly"]
    invalid = ["2026-02-30T00:00:00Z", "2026-8-1", " 2026-08-01", "2026", "", None]
    days = evaluate(times.parse_iso_date_part("x"), "x string", *valid, *invalid)
    assert days == [day("2026-08-01")] * 3 + [None] * 6


def test_local_day_handles_dst_transition(evaluate):
    timestamps = [
        "2026-10-24 21:59",
        "2026-10-24 22:00",
        "2026-10-25 22:59",
        "2026-10-25 23:00",
    ]
    label = times.day_label(times.local_day("ts", "Europe/Madrid"))
    assert evaluate(label, "ts timestamp_ntz", *timestamps) == [
        "10-24",
        "10-25",
        "10-25",
        "10-26",
    ]


@pytest.mark.parametrize(
    ("unit", "start"),
    [
        ("hour", "2026-10-04 02:00"),
        ("day", "2026-10-04"),
        ("week", "2026-09-28"),
        ("month", "2026-10-01"),
    ],
)
def test_period_start_handles_session_timezone_dst_gap(evaluate, unit, start):
    starts = evaluate(
        times.period_start(unit, "ts"), "ts timestamp_ntz", "2026-10-04 02:30"
    )
    assert starts == [at(start)]


def test_elapsed_ignores_session_timezone_dst_transitions(evaluate):
    intervals = [
        ("2026-10-03 12:00", "2026-10-04 12:30"),
        ("2026-10-04 12:00", "2026-10-03 12:00"),
    ]
    hours = times.elapsed("a", "b", times.HOUR)
    assert evaluate(hours, "a timestamp_ntz, b timestamp_ntz", *intervals) == [
        24.5,
        -24.0,
    ]


@pytest.mark.parametrize(
    "bad", [{"as_of": datetime(2027, 1, 1, tzinfo=UTC)}, {"test_domain": ""}]
)
def test_launch_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Launch(**bad)
