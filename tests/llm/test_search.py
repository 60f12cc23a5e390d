"""Tests for MaxScore top-k search against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm.batches import sizes_to_offsets
from funnelworks.llm.search import InvertedIndex, quantize, top_k_search
from tests.llm.samples import with_conflicting_columns
from tests.support.comparing import assert_rows_equal

SPARSE_VECTOR_SCHEMA = "id BIGINT, terms ARRAY<INT>, weights ARRAY<BIGINT>"
vectors = st.dictionaries(st.integers(0, 9), st.integers(-4, 4), max_size=8)


def dot_product(a: dict, b: dict) -> int:
    return sum(weight * b.get(term, 0) for term, weight in a.items())


def to_arrays(*rows: dict) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.array([entry for row in rows for entry in row.items()], int).reshape(-1, 2).T
    )


def build_index(rows: list[dict]) -> InvertedIndex:
    return InvertedIndex(*to_arrays(*rows), sizes_to_offsets(list(map(len, rows))))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(vectors, min_size=1, max_size=40), vectors, st.integers(1, 5))
def test_pruning_preserves_top_k(rows, query, k):
    expected = sorted((-dot_product(query, row), i) for i, row in enumerate(rows))[:k]
    row_indices, scores = build_index(rows).top(*to_arrays(query), k)
    assert list(zip(-scores, row_indices)) == expected


def test_pruning_skips_most_postings_of_low_weight_terms():
    rows = [
        {0: 1, 1: 2, 2: 1} | ({3: 100 + i} if i % 500 == 0 else {})
        for i in range(10_000)
    ]
    index = build_index(rows)
    row_indices, _ = index.top(*to_arrays({0: 1, 1: 1, 2: 1, 3: 1}), 3)
    assert row_indices.tolist() == [9500, 9000, 8500] and index.reads < 100


def test_raises_on_potential_score_overflow():
    with pytest.raises(OverflowError):
        build_index([{0: 2**40}]).top(*to_arrays({0: 2**40}), 1)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_sharded_search_matches_brute_force(spark, skip_own_id):
    rng = np.random.default_rng(0)
    rows = [
        (row_id, dict(enumerate(rng.integers(-3, 4, row_id % 7).tolist())))
        for row_id in range(-5, 90)
    ]
    rows += [(row_id, {0: 3, 1: 3}) for row_id in range(90, 130)] + [(90, {0: 3, 1: 3})]
    data = [(row_id, list(row), list(row.values())) for row_id, row in rows]
    data += [
        (None, [0], [9]),
        (200, None, None),
        (201, [0], [None]),
        (202, [0, 1], [9]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(data, SPARSE_VECTOR_SCHEMA)
    )
    shard_options = {"shard_rows": 20, "block_queries": 4}
    actual_df = top_k_search(
        vectors_df.where("id % 10 = 0"),
        vectors_df,
        4,
        skip_own_id=skip_own_id,
        **shard_options,
    )

    expected = []
    for query_id, query in {
        row_id: row for row_id, row in rows if row_id % 10 == 0
    }.items():
        scored = [
            (-dot_product(query, row), row_id)
            for row_id, row in rows
            if row_id != query_id or not skip_own_id
        ]
        expected += [
            (query_id, i + 1, row_id, -neg_score)
            for i, (neg_score, row_id) in enumerate(sorted(scored)[:4])
        ]
    assert_rows_equal(actual_df, expected)


def test_search_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0], [2]), (2, [0], [-3])], SPARSE_VECTOR_SCHEMA
    )
    assert_rows_equal(
        top_k_search(vectors_df, vectors_df, 5, skip_own_id=True),
        [(1, 1, 2, -6), (2, 1, 1, -6)],
    )
    assert top_k_search(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_k_search(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    dense_vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame(
        list(enumerate(dense_vectors)), "key INT, vector ARRAY<FLOAT>"
    )
    assert_rows_equal(
        quantize(vectors_df, "key", "vector", 256),
        [(0, [0, 1], [128, -1]), (1, [], [])],
    )
