"""Tests comparing the generic operators with brute-force results, with and without hot keys."""

import statistics
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, spark_partition_id

from funnelworks.operators import markov
from funnelworks.operators.aggregates import add_up, distinct_counts, latest_per_key
from funnelworks.operators.folds import BLOCK_ROWS, running_fold
from funnelworks.operators.frames import df_from_values, single_row_df
from funnelworks.operators.graphs import connected_components, trace_to_roots
from funnelworks.operators.joins import attach_flags, salted_join
from funnelworks.operators.markov import compute_absorption_probabilities
from funnelworks.operators.quantiles import exact_medians
from funnelworks.operators.series import (
    count_active_spans_by_day,
    date_spine,
    fill_calendar,
)
from funnelworks.operators.skew import MIN_HOT_ROWS_SETTING, profile_keys
from funnelworks.operators.timelines import (
    PrecedingSum,
    NearestValue,
    with_window_measures,
    asof_join_next,
    asof_join_totals,
)
from tests.support.comparing import assert_rows_equal, collect_by_key
from tests.support.rows import day, make_df
from tests.support.stages import collect_stage_metrics

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
wait_times = st.integers(-3, 3) | st.integers(-(2**50), 2**50)


def skewed_key(rng: Random) -> int:
    return rng.choice([0, 0, 1, rng.randrange(2, 40)])


def test_add_up_groups_null_keys_and_fills_missing_values_with_zero(spark):
    dfs = [
        make_df(spark, "key string, a int", [("x", 1), ("x", 2), (None, 3)]),
        make_df(spark, "key string, b int", [(None, 4), ("y", None)]),
        df_from_values(spark, "key", ["z"]),
    ]
    assert_rows_equal(
        add_up(dfs, ["key"]), [("x", 3, 0), (None, 3, 4), ("y", 0, 0), ("z", 0, 0)]
    )


@property_test_settings
@given(st.lists(st.none() | st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1)))
def test_distinct_counts_are_exact_across_bigint_range(spark, ids):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1]
    rows = [("drawn", value) for value in ids] + [
        ("edges", value) for value in boundary_ids
    ]
    df = make_df(spark, "measure string, identity bigint", rows)
    counts_df = distinct_counts(df, ["drawn", "edges", "absent"])
    assert_rows_equal(counts_df, [(len(set(ids) - {None}), 8, 0)])


def test_distinct_counts_shuffles_each_id_once_across_measures(spark):
    ids_df = spark.range(100, numPartitions=2).selectExpr("id * 1000 AS identity")
    measures_df = ids_df.selectExpr(
        "identity", "explode(array('a', 'b', 'b', 'c')) AS measure"
    )
    counts_df = distinct_counts(measures_df, ["a", "b", "c"])
    stages = collect_stage_metrics(spark, counts_df.collect)
    assert max(stage.shuffleWriteRecords() for stage in stages) == 100
    assert_rows_equal(counts_df, [(100, 100, 100)])


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 1, "old"),
        ("a", 2, 2, "tied"),
        ("a", 2, 3, None),
        ("a", None, 4, "undated"),
    ]
    df = make_df(spark, "key string, at int, id int, value string", rows)
    assert_rows_equal(latest_per_key(df, ["key"], ["at", "id"]), [("a", 2, 3, None)])


def test_attach_flags_preserves_row_count_and_defaults_to_false(spark):
    members_df = make_df(spark, "id int", [(1,), (2,), (3,), (None,)])
    facts_df = make_df(
        spark, "id int, paid boolean", [(1, False), (1, True), (2, None), (None, True)]
    )
    flagged_df = attach_flags(members_df, [facts_df], "id")
    assert_rows_equal(flagged_df, [(1, True), (2, False), (3, False), (None, False)])


def test_profile_keys_detects_hot_keys_and_returns_exact_row_count(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(300_000, numPartitions=5).selectExpr(key_expr)
    profile = profile_keys(df, ["key"])
    assert profile.rows == 300_000
    assert_rows_equal(df.where(profile.is_hot()).distinct(), [(-1,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(session, how):
    rng = Random(1)
    rows = [(rng.choice([None, skewed_key(rng)]), n) for n in range(300)]
    names = {key: f"name {key}" for key in range(0, 40, 2)}
    lookup_df = make_df(session, "key bigint, name string", names.items())
    joined_df = salted_join(
        make_df(session, "key int, id int", rows), lookup_df, ["key"], how
    )
    expected = [
        (key, n, names.get(key)) for key, n in rows if how == "left" or key in names
    ]
    assert_rows_equal(joined_df, expected)


def test_salted_join_distributes_hot_key_across_partitions(at_scale):
    df = at_scale.range(600_000).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key", "rand(1) AS x"
    )
    joined_df = salted_join(df, at_scale.range(600_000).toDF("key"), ["key"])
    partitions_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum("x")
    )
    assert max(partition.rows for partition in partitions_df.collect()) < 600_000 / 2


def test_window_measures_match_sequential_scan_of_deduplicated_rows(session):
    rng = Random(2)
    values = [None] * 20 + [1, 2, 5]
    rows = [
        (skewed_key(rng), rng.randrange(9), n, rng.choice(values)) for n in range(400)
    ]
    measures = {
        "total": PrecedingSum("value"),
        "before": NearestValue("value", after=False),
        "after": NearestValue("value", after=True),
    }
    df = make_df(
        session, "key int, at int, id int, value int", rows + rows[:50] + rows[:1] * 200
    )

    expected = []
    for row in rows:
        non_null_rows = [
            other
            for other in sorted(rows)
            if other[0] == row[0] and other[3] is not None
        ]
        preceding = [other[3] for other in non_null_rows if other < row]
        following = [other[3] for other in non_null_rows if other > row]
        expected.append(
            (*row, sum(preceding), ([None] + preceding)[-1], (following + [None])[0])
        )
    assert_rows_equal(
        with_window_measures(df, ["key"], ["at", "id"], measures), expected
    )


def test_asof_joins_match_brute_force_search(session):
    rng = Random(3)
    keys = [skewed_key(rng) if n % 4 else None for n in range(300)]
    rows = [(key, rng.randrange(60), n) for n, key in enumerate(keys)]
    facts = [(key, rng.choice([None, *range(40)]), 2) for key in keys[:90]]
    left_df = make_df(session, "key int, at int, id int", rows)
    right_df = make_df(session, "key int, moment int, n int", facts)
    join_kwargs = {"key": "key", "row_id": "id", "at": "at", "moment": "moment"}

    def get_timestamps(key):
        return [ts for k, ts, _ in facts if k == key and None not in (k, ts)]

    expected_next = [
        (k, t, n, min((ts for ts in get_timestamps(k) if ts >= t), default=None))
        for k, t, n in rows
    ]
    expected_totals = [
        (k, t, n, sum(2 for ts in get_timestamps(k) if ts < t)) for k, t, n in rows
    ]
    assert_rows_equal(asof_join_next(left_df, right_df, **join_kwargs), expected_next)
    assert_rows_equal(
        asof_join_totals(left_df, right_df, **join_kwargs), expected_totals
    )


def test_running_fold_preserves_order_across_nested_blocks(session):
    rng = Random(4)
    lengths = {"long": BLOCK_ROWS**2 + 5, "one block": BLOCK_ROWS, "single": 1}
    texts_by_key = {
        key: rng.choices(["a", "b", None], k=length) for key, length in lengths.items()
    }
    rows = [
        (key, n, text)
        for key, texts in texts_by_key.items()
        for n, text in enumerate(texts)
    ]
    df = make_df(session, "key string, n int, text string", rows)
    expected = [
        (key, n, text or None)
        for key, texts in texts_by_key.items()
        for n, text in enumerate(accumulate(part or "" for part in texts))
    ]
    assert_rows_equal(running_fold(df, ["key"], ["n"], "text", concat), expected)


def test_trace_to_roots_finds_roots_and_returns_null_for_cycles(at_scale):
    chain = {node: node - 1 for node in range(1, 40)}
    star = dict.fromkeys(range(100, 160), 20)
    cycles = {200: 200, 210: 211, 211: 212, 212: 210, 213: 210, 214: 213}
    edges_df = make_df(
        at_scale, "node bigint, parent bigint", (chain | star | cycles).items()
    )
    expected = [
        *((node, 0, node) for node in chain),
        *((node, 0, 21) for node in star),
        *((node, None, None) for node in cycles),
    ]
    assert_rows_equal(trace_to_roots(edges_df), expected)


def test_connected_components_match_naive_union_find(at_scale):
    rng = Random(5)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (45, 45),
        (47, 46),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(at_scale, "a bigint, b bigint", edges)), expected
    )


@property_test_settings
@given(st.lists(st.tuples(st.sampled_from("ab"), wait_times)))
def test_medians_are_exact(spark, rows):
    df = make_df(
        spark, "side string, wait bigint", [*rows, ("a", None), ("unlisted", 1)]
    )
    sides = {side for side, _ in rows}
    expected = [
        (side, statistics.median(v for s, v in rows if s == side)) for side in sides
    ]
    assert_rows_equal(exact_medians(df, "side", ["a", "b"], "wait"), expected)


@pytest.mark.parametrize("max_dense_states", [100, 2], ids=["solved", "eliminated"])
def test_absorption_probabilities_handle_cycles_and_dead_ends(spark, max_dense_states):
    transitions = [
        ("shop", "home", "home", 7),
        ("shop", "home", "cart", 1),
        ("shop", "home", "help", 1),
        ("shop", "cart", "home", 1),
        ("shop", "cart", "paid", 999),
        ("shop", "help", None, 1),
        ("shop", "paid", None, 999),
        ("blog", "home", None, 3),
    ]
    df = make_df(
        spark, "site string, state string, next_state string, n bigint", transitions
    )
    expected = [
        ("shop", "home", 9, 999 / 1999),
        ("shop", "cart", 1000, 1998 / 1999),
        ("shop", "help", 1, 0.0),
        ("shop", "paid", 999, 1.0),
        ("blog", "home", 3, 0.0),
    ]
    assert_rows_equal(
        compute_absorption_probabilities(df, "site", "paid", max_dense_states), expected
    )


def test_state_elimination_pass_count_is_independent_of_cycle_weight(
    spark, monkeypatch
):
    pass_counts = Counter()
    original_bypass = markov._bypass

    def bypass_spy(*args):
        pass_counts[cycle_weight] += 1
        return original_bypass(*args)

    monkeypatch.setattr(markov, "_bypass", bypass_spy)
    for cycle_weight in (1, 10**6):
        transitions = [
            ("a", "b", cycle_weight),
            ("b", "a", cycle_weight),
            ("b", "paid", 3),
            ("b", None, 1),
        ]
        expected = {"a": 0.75, "b": 0.75, "paid": 1.0}
        for n in range(1200):
            transitions += [
                (f"x{n}", f"y{n}", cycle_weight),
                (f"y{n}", f"x{n}", cycle_weight),
                (f"y{n}", "a", n + 1),
            ]
            transitions.append((f"y{n}", None, 1))
            expected |= dict.fromkeys([f"x{n}", f"y{n}"], 0.75 * (n + 1) / (n + 2))
        rows = [
            ("shop", *transition) for transition in [*transitions, ("paid", None, 3)]
        ]
        df = make_df(
            spark, "site string, state string, next_state string, n bigint", rows
        )
        assert_rows_equal(
            compute_absorption_probabilities(df, "site", "paid").select(
                "state", "chance"
            ),
            expected.items(),
        )
    assert pass_counts == {1: 1, 10**6: 1}


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(at_scale):
    session = at_scale.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    df = session.range(200_000, numPartitions=1).selectExpr(
        "IF(id % 2000 = 0, -1, id) AS key"
    )
    for num_partitions, expected_hot_keys in [(100, 0), (5000, 1)]:
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        assert len(profile_keys(df, ["key"]).hot) == expected_hot_keys


def test_window_measures_deduplicate_sort_key_ties_with_and_without_hot_keys(session):
    df = session.range(60).selectExpr(
        "0 AS key", "id % 20 AS at", "1 AS one", "id AS note"
    )
    result_df = with_window_measures(
        df, ["key"], ["at"], {"before": PrecedingSum("one")}
    )
    assert_rows_equal(result_df.select("at", "before"), [(n, n) for n in range(20)])


def test_fill_calendar_spans_year_boundary_and_drops_out_of_range_days(spark):
    series_df = make_df(
        spark, "day date, n int", [("2026-12-31", 2), ("2027-01-03", 1), (None, 5)]
    )
    filled_df = fill_calendar([series_df], day("2026-12-31"), day("2027-01-01"))
    assert_rows_equal(filled_df, [(day("2026-12-31"), 2), (day("2027-01-01"), 0)])


def test_date_spine_is_empty_when_end_precedes_start(spark):
    assert date_spine(
        single_row_df(spark), day("2027-01-02"), day("2027-01-01")
    ).isEmpty()


def test_counts_active_spans_for_each_day(spark):
    spans = [(1, 3), (2, None), (2, 2), (4, 9)]
    rows = [
        ("open", f"2026-08-0{start}", end and f"2026-08-0{end}") for start, end in spans
    ]
    df = make_df(spark, "measure string, since date, until date", rows)
    counts_df = count_active_spans_by_day(
        df, ["open"], day("2026-08-01"), day("2026-08-05")
    )
    expected = Counter(
        day(f"2026-08-0{n}")
        for start, end in spans
        for n in range(start, min(end or 6, 6))
    )
    assert collect_by_key(counts_df, "day", "open") == expected
