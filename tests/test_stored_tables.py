"""Tests for versioned tables with atomic commits."""

import pytest
from pyspark.sql.functions import col, expr

from funnelworks.operators.aggregates import add_up
from funnelworks.sources import stored
from funnelworks.sources.files import CommitLog
from funnelworks.sources.stored import StoredTable
from tests.support.comparing import JOB_ERRORS, assert_rows_equal
from tests.support.rows import make_df


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, "shop string, item string, n bigint", rows)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path),
        partition="shop",
        merge=lambda df: add_up([df], ["shop", "item"]),
    )


def test_read_distinguishes_unwritten_table_from_empty_table(table, counts):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(counts())
    assert (table.read().dtypes, table.read().count()) == (counts().dtypes, 0)


def test_earlier_versions_stay_readable(table, counts):
    table.replace(counts(("a", "x", 1)))
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert_rows_equal(table.read(1), [("a", "x", 1)])
    assert_rows_equal(table.read(), [("a", "x", 2)])


def test_failed_write_leaves_table_unchanged(table, counts):
    table.replace(counts(("a", "x", 1)))
    df = counts(("a", "x", 5), ("b", "x", 0)).repartition(2)
    with pytest.raises(JOB_ERRORS):
        table.replace(df.withColumn("n", expr("IF(n = 0, raise_error('stop'), n)")))
    assert table.version == 1
    assert_rows_equal(table.read(), [("a", "x", 1)])


def test_replace_partitions_does_not_rewrite_other_partitions(table, counts):
    table.replace(counts(("a", "x", 1), ("b", "x", 1), (None, "x", 1)))
    table.replace_partitions(counts(("b", "y", 2), (None, "y", 3)))
    (unchanged_dir,) = set(table.folders(1)) & set(table.folders())
    assert unchanged_dir.endswith("shop=a")
    assert_rows_equal(table.read(), [("a", "x", 1), ("b", "y", 2), (None, "y", 3)])


def test_upsert_rewrites_only_affected_partitions(table, counts):
    table.upsert(counts(("a", "x", 1), ("b", "x", 7)))
    table.upsert(counts(("a", "x", 1), ("a", "y", 3)))
    assert_rows_equal(table.read(), [("a", "x", 2), ("a", "y", 3), ("b", "x", 7)])
    assert (
        len(table.folders()),
        len(set(table.folders(1)) & set(table.folders())),
    ) == (2, 1)


def test_batch_compaction_does_not_change_read_results(
    spark, table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_AT", 2)
    append_only_table = StoredTable(spark, str(tmp_path / "unmerged"))
    for batch_id, expected_dir_count in enumerate([1, 1, 2, 1, 2]):
        for target in (table, append_only_table):
            target.add_batch(counts(("a", "x", 1)), batch_id)
            assert len(target.folders()) == expected_dir_count
        assert_rows_equal(table.read(), [("a", "x", batch_id + 1)])
        assert_rows_equal(append_only_table.read(), [("a", "x", 1)] * (batch_id + 1))


def test_replayed_batch_is_skipped(table, counts):
    for batch_id in (0, 0, 1, 1):
        table.add_batch(counts(("a", "x", 1)), batch_id)
    assert_rows_equal(table.read(), [("a", "x", 2)])


def test_read_matching_merges_rows_and_matches_null_keys(table, counts):
    for batch_id in range(2):
        table.add_batch(
            counts(("a", "x", 1), ("a", "y", 1), (None, None, 2), ("b", "x", 1)),
            batch_id,
        )
    keys_df = counts(("a", "x", 0), (None, None, 0), ("c", "x", 0)).drop("n")
    assert_rows_equal(table.read_matching(keys_df), [("a", "x", 2), (None, None, 4)])


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.commit(1, writer="first")
    with pytest.raises(FileExistsError):
        commit_log.commit(1, writer="second")
    assert list(commit_log.newest_first()) == [{"version": 1, "writer": "first"}]
