"""Tests for the CLI, run in-process using the test Spark session."""

import json
import re
from pathlib import Path

import pytest

from funnelworks.catalog import QUERIES, get_query_description
from funnelworks.cli import main
from funnelworks.sources.schemas import DATABASE_TABLES
from tests.support.comparing import assert_rows_equal, collect_by_key
from tests.support.rows import make_arrow_table, at, day, event, metric, user


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout lines."""

    def run_cli(*args) -> tuple[int, list[str]]:
        exit_code = main(list(map(str, args)))
        return exit_code, capsys.readouterr().out.splitlines()

    return run_cli


def test_every_query_is_listed_and_documented(command):
    exit_code, lines = command("list")
    assert exit_code == 0
    assert dict(line.split(maxsplit=1) for line in lines) == {
        n: get_query_description(n) for n in QUERIES
    }
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs/queries.md")
        .read_text(encoding="utf-8")
    )
    assert (
        set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == QUERIES.keys()
    )


def test_run_applies_launch_options(spark, command, tables, tmp_path):
    source_dir = tables(users=[user(1, landing_source="spring"), user(2)])
    output = tmp_path / "out"
    launch_args = [
        "--flow",
        "spring",
        "--start",
        "2026-08-01",
        "--as-of",
        "2026-08-03T01:00+02:00",
    ]
    command(
        "run",
        "daily_milestones",
        "--sources",
        source_dir,
        *launch_args,
        "--output",
        output,
    )
    accounts_by_day = collect_by_key(spark.read.parquet(str(output)), "day", "ac")
    assert accounts_by_day == {day("2026-08-01"): 1, day("2026-08-02"): 0}


def test_sql_accepts_named_parameters(spark, command, tables, tmp_path):
    source_dir = tables(users=[user(1), user(2, segment="a=b")])
    output = tmp_path / "out"
    statement = (
        "SELECT id FROM users WHERE segment = :clinic AND landing_source = :flow"
    )
    command(
        "sql",
        statement,
        "--sources",
        source_dir,
        "--param",
        "clinic=a=b",
        "--output",
        output,
    )
    assert_rows_equal(spark.read.parquet(str(output)), [(2,)])


def test_event_counts_support_custom_filters_and_breakdowns(
    spark, command, tables, tmp_path
):
    props = ['{"app":{"version":"2"},"os":"a"}', '{"app":{"version":"3"},"os":"b"}']
    source_dir = tables(
        product_events=[event(1, "tap", "2026-08-05", props=text) for text in props]
    )
    period_args = ["--start", "2026-08-01", "--as-of", "2026-09-01", "--unit", "month"]
    io_args = ["--sources", source_dir, "--output"]
    output = tmp_path / "out"
    command(
        "count", "tap", *period_args, "--where", "props.app.version=3", *io_args, output
    )
    counts = collect_by_key(spark.read.parquet(str(output)), "period_start", "n")
    assert counts == {at("2026-08-01"): 1, at("2026-09-01"): 0}

    set_args = ["--set", "where={}", "--set", "breakdown=os"]
    command("run", "event_property_segmentation", *set_args, *io_args, f"{output}-os")
    assert collect_by_key(spark.read.parquet(f"{output}-os"), "os", "events") == {
        "a": 1,
        "b": 1,
    }


def test_refresh_prints_run_summary_and_passes_check(command, tables, tmp_path):
    store_dir = tmp_path / "store"
    assert command("check", "--store", store_dir) == (
        1,
        ["FAILED: nothing has been published"],
    )

    missing_table_args = ["--table", f"health_profiles={tmp_path}/nowhere"]
    exit_code, lines = command(
        "refresh", "--sources", tables(), "--store", store_dir, *missing_table_args
    )
    summary = json.loads(lines[-1])
    assert (exit_code, summary["run_id"], summary["data_changed"]) == (0, 1, True)
    assert Path(summary["export"]).is_dir() and summary["failed_builders"] == [
        "outcomes"
    ]
    assert any("outcomes: could not be built" in line for line in lines)
    assert command("check", "--store", store_dir)[0] == 0


def test_check_fails_on_missing_keys_and_writes_nothing(command, tables):
    history_dir = Path(tables(published_metrics=[metric(1, "marker", "stamp", None)]))
    paths_before = set(history_dir.rglob("*"))
    exit_code, lines = command("check", "--history", history_dir)
    assert (exit_code, lines[-1]) == (
        1,
        "FAILED: 32 required keys are missing or doubled",
    )
    assert set(history_dir.rglob("*")) == paths_before


def test_exports_are_loaded_and_profiled(spark, command, tmp_path):
    for table in DATABASE_TABLES:
        header = ",".join(make_arrow_table(table, []).column_names)
        Path(tmp_path, f"{table}.csv").write_text(
            f"{header}\n7{',' * header.count(',')}\n"
        )
    output = tmp_path / "profile"
    command(
        "load-exports",
        "--exports",
        tmp_path,
        "--store",
        tmp_path / "db",
        "--output",
        output,
    )
    populated_df = spark.read.parquet(str(output)).where("distinct_count = 1")
    assert collect_by_key(populated_df, "table_name", "column_name") == dict.fromkeys(
        DATABASE_TABLES, "id"
    )
