"""Tests that compare approximate reports with exact results."""

import math
import os
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import pytest

from funnelworks.definitions import definition
from funnelworks.plans import queries
from funnelworks.plans.sketches import find_heavy_hitters
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
    run_duckdb,
)
from tests.support.rows import add_file, day, event


def test_unique_visitor_estimates_are_within_five_percent(spark, medium):
    exact_rows = collect_sorted_rows(
        run_duckdb(medium, definition("exact_unique_visitors"))
    )
    approx_rows = collect_sorted_rows(queries.approx_unique_visitors(spark, medium))
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_stored_sketches_merge_incremental_loads_without_double_counting(
    spark, tables, tmp_path
):
    for visitor_ids, ts in [
        ((1, 2), "2026-08-03"),
        ((2, 3), "2026-08-04"),
        ((3, 4), "2026-08-04"),
    ]:
        source_dir = tables(
            product_events=[
                event(visitor_id, SITE_VIEW, ts) for visitor_id in visitor_ids
            ]
        )
        estimates_df = queries.approx_unique_visitors(
            spark, source_dir, store=str(tmp_path / "sketches")
        )
    assert collect_by_key(estimates_df, "unit", "period_start", "visitors") == {
        ("day", day("2026-08-03")): 2,
        ("day", day("2026-08-04")): 3,
        ("week", day("2026-08-03")): 4,
        ("month", day("2026-08-01")): 4,
        ("total", day("2026-07-20")): 4,
    }


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, medium):
    delays = defaultdict(list)
    for segment, milestone, hours in collect_sorted_rows(
        run_duckdb(medium, definition("milestone_delays"))
    ):
        delays[segment, milestone].append(hours)

    approx_rows = collect_sorted_rows(queries.approx_milestone_delays(spark, medium))
    assert {row[:2]: row[2] for row in approx_rows} == {
        key: len(values) for key, values in delays.items()
    }
    for segment, milestone, n, *estimates in approx_rows:
        sorted_delays = sorted(delays[segment, milestone])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor(n * (quantile - 0.005)), 1)
            max_rank = min(math.ceil(n * (quantile + 0.005)), n)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_finds_evenly_distributed_and_clustered_heavy_hitters(spark):
    visitor_id_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id < 2021 THEN -2
                      WHEN id % 100 = 1 THEN -3 ELSE id END AS visitor_id"""
    events_df = spark.range(200_000, numPartitions=70).selectExpr(visitor_id_expr)
    heavy_hitters_df = find_heavy_hitters(events_df, Fraction(1, 100))
    assert_rows_equal(heavy_hitters_df, [(-1, 2000, 200_000), (-2, 2000, 200_000)])


def test_incremental_sketch_load_skips_processed_files(spark, tables, tmp_path):
    source_dir = tables(product_events=[event(1, SITE_VIEW, "2026-08-03")])
    store_dir = str(tmp_path / "s")
    queries.approx_unique_visitors(spark, source_dir, store=store_dir)
    # Deliberately corrupt the file, preserving its size and mtime so only a read would detect it.
    (processed_file,) = Path(source_dir).glob("product_events.parquet/*")
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_file(source_dir, "product_events", [event(2, SITE_VIEW, "2026-08-03")])
    for load, expected_visitors in [(False, 1), (True, 2), (True, 2)]:
        estimates_df = queries.approx_unique_visitors(
            spark, source_dir, store=store_dir, load=load
        )
        assert (
            collect_by_key(estimates_df, "unit", "visitors")["total"]
            == expected_visitors
        )


@pytest.mark.parametrize("others", [0, 5000])
def test_bot_detection_is_independent_of_total_traffic(spark, tables, others):
    visitor_ids = [*[-1] * 101, *[-2] * 100, *[None] * 199, *range(others)]
    events = [
        event(visitor_id, FORM_VIEWS[0], "2026-08-01") for visitor_id in visitor_ids
    ]
    for visitor_id, active_days in {-3: 21, -4: 20}.items():
        events += [
            event(visitor_id, SITE_VIEW, f"2026-08-{n + 1:02}")
            for n in range(active_days)
        ]
    traffic_df = queries.robot_traffic_daily(
        spark, tables(product_events=events + events[:300])
    )
    expected = (400 + others, 2, 101, 1, 100 * 101 / (400 + others))
    assert_rows_equal(traffic_df.where("day = '2026-08-01'").drop("day"), [expected])
