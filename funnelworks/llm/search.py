"""Exact top-k search by integer inner product, using MaxScore on a sharded inverted index.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size, and each
shard-block pair is processed by one task. Nothing is broadcast or collected, so both inputs can be
arbitrarily large.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from funnelworks.llm.batches import flatten_lists
from funnelworks.operators.skew import get_shuffle_partitions

SHARD_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 10

# Number of top candidates per requested result that are fully scored to set the pruning threshold.
_CANDIDATES_PER_RESULT = 4

_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` and ``weights``, using ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = col(vector_column).cast("array<double>")
    is_finite = forall(
        values, lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) < math.inf)
    )
    return vectors.where(is_finite).select(
        col(id_column).alias("id"),
        transform(values, lambda _, dimension: dimension).alias("terms"),
        transform(values, lambda x: floor(scale * x)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have an ``id``, distinct integer ``terms`` and integer ``weights``, which may be
    negative. A term missing from either vector contributes 0, so an empty vector always scores 0.
    Ties are broken by ascending id. Rows containing nulls or arrays of mismatched length are
    dropped. Duplicate corpus rows are ranked separately, while queries are deduplicated by id,
    keeping the maximum vector. The result is empty if either input is empty. Other columns are
    ignored, and an error is raised if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = _filter_valid_vectors(corpus)
    max_vector = F.max(struct("terms", "weights")).alias("vector")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(max_vector)
        .select("id", "vector.*")
    )
    num_shards = max(math.ceil(corpus.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def partition_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ):
        return (
            df.withColumn(bucket_col, pmod(xxhash64("id"), lit(buckets)).cast("int"))
            .withColumn(replica_col, explode(sequence(lit(0), lit(replicas - 1))))
            .repartition(get_shuffle_partitions(df), "shard", "block")
            .groupBy("shard", "block")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    hits = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(corpus, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search, "query_id BIGINT, id BIGINT, score BIGINT")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


class InvertedIndex:
    """An inverted index over one shard, with zero-based row indices.

    ``reads`` counts the postings that searches have traversed or probed.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._size, self.reads = len(offsets) - 1, 0
        nonzero = np.flatnonzero(weights)
        order = nonzero[np.argsort(terms[nonzero], kind="stable")]
        self._rows = np.repeat(np.arange(self._size), np.diff(offsets))[order]
        self._weights = weights[order]
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._bounds = np.append(starts, len(order))
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows, breaking ties by ascending index.

        Terms are sorted by descending score upper bound. Trailing terms whose combined bound is
        below the threshold are non-essential: their posting lists are probed rather than
        traversed, and only for rows that can still reach the threshold.
        """
        query, suffix_bounds = self._by_bound(terms, weights)
        scores = np.zeros(self._size, np.int64)
        num_initial = int(np.count_nonzero(suffix_bounds > suffix_bounds[0] // 2))
        self._traverse(query[:num_initial], scores)
        threshold = self._threshold(query[num_initial:], scores, k)
        num_essential = max(
            num_initial, int(np.count_nonzero(suffix_bounds[:-1] >= threshold))
        )
        self._traverse(query[num_initial:num_essential], scores)
        rows = np.arange(self._size)
        for i in range(num_essential, len(query) + 1):
            is_competitive = scores + suffix_bounds[i] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            if i < len(query):
                scores += self._probe(*query[i], rows)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Sort the indexed query terms with nonzero weight by descending score upper bound.

        Return their (posting list index, weight) pairs and the suffix sums of their bounds.
        """
        is_active = np.isin(terms, self._terms) & (weights != 0)
        term_indices = np.searchsorted(self._terms, terms[is_active])
        weights = weights[is_active]
        extremes = np.stack([self._highest[term_indices], self._lowest[term_indices]])
        if np.abs(extremes * weights.astype(float)).max(axis=0).sum() >= 2.0**63:
            raise OverflowError("scores may not fit 64 bits; scale the weights down")
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        suffix_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)
        return (
            list(zip(term_indices[order].tolist(), weights[order].tolist())),
            suffix_bounds,
        )

    def _threshold(self, remaining: list, partial_scores: np.ndarray, k: int) -> int:
        """Return a lower bound on the k-th highest score by fully scoring the top candidates."""
        count = min(_CANDIDATES_PER_RESULT * k, self._size)
        top_rows = np.sort(np.argpartition(-partial_scores, count - 1)[:count])
        scores = sum(
            (self._probe(*term, top_rows) for term in remaining),
            partial_scores[top_rows],
        )
        return int(np.sort(scores)[-min(k, count)])

    def _traverse(self, query: list, scores: np.ndarray) -> None:
        for term_index, weight in query:
            span = slice(self._bounds[term_index], self._bounds[term_index + 1])
            np.add.at(scores, self._rows[span], weight * self._weights[span])
            self.reads += span.stop - span.start

    def _probe(self, term_index: int, weight: int, rows: np.ndarray) -> np.ndarray:
        start, stop = self._bounds[term_index : term_index + 2]
        positions = start + self._rows[start : stop - 1].searchsorted(rows)
        self.reads += len(rows)
        return weight * self._weights[positions] * (self._rows[positions] == rows)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(id) AS id",
        "CAST(terms AS ARRAY<BIGINT>) AS terms",
        "CAST(weights AS ARRAY<BIGINT>) AS weights",
    )
    return typed_vectors.where(
        "id IS NOT NULL AND size(terms) = size(weights)"
        " AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    ids, *vectors = _unpack_vectors(shard.sort_by("id"))
    index, hits = InvertedIndex(*vectors), []
    query_ids, terms, weights, offsets = _unpack_vectors(block)
    for query_id, start, stop in zip(query_ids, offsets, offsets[1:]):
        bisect_ids = partial(ids.searchsorted, query_id)
        num_self_matches = (
            bisect_ids("right") - bisect_ids("left") if skip_own_id else 0
        )
        rows, scores = index.top(
            terms[start:stop], weights[start:stop], k + num_self_matches
        )
        matches = np.stack([np.full(len(rows), query_id), ids[rows], scores])
        hits.append(
            matches[:, matches[1] != query_id][:, :k] if num_self_matches else matches
        )
    return pa.table(list(np.ascontiguousarray(np.hstack(hits))), schema=_HITS_SCHEMA)


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, ...]:
    terms, offsets = flatten_lists(table["terms"].combine_chunks())
    weights, _ = flatten_lists(table["weights"].combine_chunks())
    return table["id"].to_numpy(), terms, weights, offsets
