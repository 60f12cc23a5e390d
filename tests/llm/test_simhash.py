"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from funnelworks.llm.corpus import identity_columns, filter_by_identity, read_table
from funnelworks.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from funnelworks.runtime import materialize
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal, collect_sorted_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), seed=42)
        for i in shingle_starts
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize(
    "distance, pack_size, long_keys",
    [(4, 512, False), (4, 3, False), (4, 3, True), (3, 8, True), (0, 8, False)],
)
def test_connected_components_match_brute_force(spark, distance, pack_size, long_keys):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))),
        }
    fingerprints = set(
        map(signed, fingerprints | {rng.getrandbits(20) << 44 for _ in range(120)})
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    edges = link_fingerprints(fingerprints_df, distance, pack_size, long_keys).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_component_avoids_quadratic_edge_count(spark):
    fingerprints_df = spark.range(2048).toDF("fingerprint")
    edges = link_fingerprints(fingerprints_df).collect()
    assert len(set(find_connected_components(range(2048), edges).values())) == 1
    assert len(edges) < len(find_close_pairs(range(2048), 4)) / 10


def test_near_duplicate_groups_match_brute_force(at_scale):
    texts = [
        f"{generate_text(seed, 700)} {generate_text(edit, edit)}"
        for seed in range(4)
        for edit in range(12)
    ]
    texts += [
        generate_text(9).upper(),
        generate_text(9).replace(" ", "\n\t"),
        "É",
        "é",
        "a b c d e",
        "one two",
    ]
    rows = [
        *enumerate(texts + [generate_text(7)] * 40),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    fingerprints = {text: plain_fingerprint(text) for _, text in rows}
    components = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 4)
    )

    def get_component_id(text: str | None) -> int | None:
        doc_ids = (
            doc_id
            for doc_id, other in rows
            if fingerprints[other] in components[fingerprints[text]]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    actual_df = group_near_duplicates(
        with_conflicting_columns(documents(at_scale, rows))
    )
    expected = [
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows
    ]
    assert max(map(len, components.values())) > 3
    assert_rows_equal(
        actual_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_filter_by_identity_shuffles_each_join_side_once(at_scale, tiny, capsys):
    docs_df = read_table(at_scale, tiny, "documents")
    filter_by_identity(
        docs_df, materialize(docs_df.select(*identity_columns())), once=True
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows + [(None, rows[4][1])]))
    )
    expected_df = documents(spark, [rows[i] for i in (0, 3, 4, 6, 7)])
    assert_rows_equal(
        deduplicated_df, collect_sorted_rows(with_conflicting_columns(expected_df))
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
