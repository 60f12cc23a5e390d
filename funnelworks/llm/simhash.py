"""SimHash near-duplicate detection, using deletion-variant signatures to generate candidate pairs.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some
segment differs by at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard, so an equi-join on these signatures finds every near-duplicate pair.

Large duplicate groups do not cause a quadratic blowup. Identical fingerprints are deduplicated, and
those that share a segment are grouped into bounded-size buckets (packs). Pack pairs are verified in
parallel across the cluster, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from funnelworks.llm.batches import sizes_to_offsets, flatten_lists, list_lengths, runs
from funnelworks.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    filter_by_identity,
    evaluate_once,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from funnelworks.operators.graphs import connected_components
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import get_shuffle_partitions
from funnelworks.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PACK_SIZE = 512

# Above this many random collisions per segment value, long keys are worth the extra keys they need.
LONG_KEYS_THRESHOLD = 32

_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 18
_PAIR_BATCH_SIZE = 1 << 19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for each input row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Words are split on ASCII whitespace, and only A-Z are lowercased. A text
    shorter than a shingle is treated as one shingle. Null texts and texts with no words have
    fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - shingle_words + 1, lit(1))
        )

        def hash_shingle(word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, shingle_words)
            )
            return xxhash64(concat_ws(" ", word, *next_words))

        return transform(start_words, hash_shingle)

    hashes = evaluate_once(extract_words(lower_ascii(text_or_empty())), hash_shingles)
    return docs.select(*identity_columns(), hashes.alias("hashes")).mapInArrow(
        _compute_majority_bits, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pack_size: int = PACK_SIZE,
    long_keys: bool | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full near-duplicate graph.

    ``fingerprints`` must be distinct. ``pack_size`` and ``long_keys`` only affect performance. By
    default, ``long_keys`` is chosen based on the fingerprint count.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 4}")
    if long_keys is None:
        long_keys = fingerprints.count() > LONG_KEYS_THRESHOLD * 2 ** (
            _FINGERPRINT_BITS // (max_distance // 2 + 1)
        )
    keys = _keys(max_distance, long_keys)
    wildcards = lit([segment for _, segment in keys])[col("key")]
    variants = (
        _bucket_fingerprints(fingerprints, [mask for mask, _ in keys], pack_size)
        .select("*", posexplode(wildcards).alias("variant", "wildcard"))
        .withColumn("signature", expr("value & ~shiftleft(1L, wildcard)"))
    )
    # Packs with the same value match on every wildcard, so keep only the first variant.
    is_canonical_pair = """l.value < r.value OR l.value = r.value AND l.variant = 0 AND r.variant = 0
        AND (l.pack < r.pack OR l.pack = r.pack AND size(l.members) > 1)"""
    # Hamming lower bound: bits set in all of one pack and none of the other differ in every pair.
    min_distance = expr("bit_count(l.in_all & ~r.in_any | r.in_all & ~l.in_any)")
    candidates = variants.alias("l").join(
        variants.alias("r"), ["key", "wildcard", "signature"]
    )
    return (
        candidates.where(expr(is_canonical_pair) & (min_distance <= max_distance))
        .selectExpr("l.members AS left", "r.members AS right")
        .repartition(
            get_shuffle_partitions(fingerprints), array_min("left"), array_min("right")
        )
        .mapInArrow(partial(_verify, max_distance), "a BIGINT, b BIGINT")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return :func:`compute_fingerprints` output with a ``component_id`` and a ``keeper`` flag.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``keeper`` marks the document
    with the smallest id in each connected component, and that id is the ``component_id``. Null ids
    sort last, and ties are broken by ``text_hash``. Null and empty texts are linked like any
    others, and texts are never truncated. Duplicate rows get the same result, empty input produces
    empty output, and other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *IDENTITY_COLUMNS)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    components = materialize(
        distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_docs = components.groupBy("root").agg(F.min("first").alias("first"))
    canonical_lookup = salted_join(
        components.drop("first"), canonical_docs, ["root"]
    ).drop("root")
    return salted_join(fingerprints, canonical_lookup, ["fingerprint"]).select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("keeper"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one canonical row per :func:`group_near_duplicates` group, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return filter_by_identity(
        docs, groups.where("keeper").select(*IDENTITY_COLUMNS).distinct(), once=True
    )


def _compute_majority_bits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in runs(list_lengths(batch["hashes"]) + 256, _HASH_BATCH_SIZE):
            hashes, offsets = flatten_lists(batch["hashes"][rows])
            sizes = np.diff(offsets)
            bin_offsets = np.repeat(256 * np.arange(len(sizes)), sizes)
            bit_counts = [
                np.bincount(bin_offsets + byte, minlength=256 * len(sizes)).reshape(
                    -1, 256
                )
                @ _BYTE_TO_BITS
                for byte in hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
            ]
            bits = np.packbits(
                2 * np.hstack(bit_counts) > sizes[:, None], bitorder="little"
            )
            yield batch[rows].select(IDENTITY_COLUMNS).append_column(
                "fingerprint", bits.view("<i8")
            )


def _keys(max_distance: int, long_keys: bool) -> list[tuple[int, list[int]]]:
    """Return the bitmask and wildcard bit positions of each blocking key.

    A long key extends the segment with one of ``max_distance + 1`` parts of the remaining bits.
    Every near-duplicate pair matches exactly on at least one part, so recall is unchanged while
    random collisions are far less frequent.
    """
    keys, bits = [], np.arange(_FINGERPRINT_BITS)
    for segment in np.array_split(bits, max_distance // 2 + 1):
        other_bits = np.setdiff1d(bits, segment)
        for part in (
            np.array_split(other_bits, max_distance + 1)
            if long_keys
            else [other_bits[:0]]
        ):
            mask = np.bitwise_or.reduce(np.int64(1) << np.concatenate([segment, part]))
            keys.append((int(mask), segment.tolist()))
    return keys


def _bucket_fingerprints(
    fingerprints: DataFrame, masks: list[int], pack_size: int
) -> DataFrame:
    """Group fingerprints by key and masked value, salting skewed values into multiple packs."""
    values = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    keyed = fingerprints.select("fingerprint", posexplode(values).alias("key", "value"))
    counts = keyed.groupBy("key", "value").agg(
        ceil(count("*") / pack_size).alias("packs")
    )
    joined = salted_join(
        keyed, materialize(counts.where("packs > 1")), ["key", "value"], "left"
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("packs", lit(1))).alias("pack")
    return materialize(
        joined.groupBy("key", "value", salt).agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )


def _verify(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = list_lengths(batch["left"]) * list_lengths(batch["right"])
        for rows in runs(pair_counts, _PAIR_BATCH_SIZE):
            left, left_offsets = flatten_lists(batch["left"][rows])
            right, right_offsets = flatten_lists(batch["right"][rows])
            fanout = np.repeat(np.diff(right_offsets), np.diff(left_offsets))
            shifts = (
                np.repeat(right_offsets[:-1], np.diff(left_offsets))
                - sizes_to_offsets(fanout)[:-1]
            )
            a = np.repeat(left, fanout)
            b = right[np.arange(len(a)) + np.repeat(shifts, fanout)]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _spanning_forest(a[is_match], b[is_match]), names=["a", "b"]
            )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]
