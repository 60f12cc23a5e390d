"""Skew detection: find the keys that dominate a table without shuffling the table.

An uptime probe, a front desk's email address or a shared tablet can account for a third of all
rows. Operators that must preserve every row detect these *hot* keys first and redistribute only
those, using the standard, cheapest plan for all other keys.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

# A key is hot if it alone would fill half of an average partition and has at least this many rows.
MIN_HOT_ROWS = 50_000
MIN_HOT_ROWS_SETTING = "spark.funnelworks.minHotRows"

# Per-partition sketches are merged in this many independent groups.
MERGE_GROUPS = 64

# A frequent-items sketch with m counters overcounts by less than 3.5 / m of the rows it has seen.
_COUNTERS_PER_VALUE = 8
# Spark's sketch supports at most a million counters, which is enough for 62,500 tasks.
_MIN_SHARE = Fraction(_COUNTERS_PER_VALUE, 1_000_000)

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class KeyProfile:
    """Row counts for a DataFrame and for its hot keys by hash (at most about two keys per task)."""

    keys: StructType
    rows: int
    hot: dict[int, int]

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. Null keys can also be hot."""
        return self._key_hash().isin(list(self.hot))

    def salts(self, num_partitions: int) -> Column:
        """Return the number of salts for a row's key: a power of two scaled to its row count."""
        hashes_by_salts = defaultdict(list)
        for key_hash, count in self.hot.items():
            min_salts = math.ceil(_SALTS_PER_TASK * num_partitions * count / self.rows)
            hashes_by_salts[1 << min_salts.bit_length()].append(key_hash)
        cases = (
            when(self._key_hash().isin(hashes), n)
            for n, hashes in hashes_by_salts.items()
        )
        return coalesce(*cases, lit(1))

    def _key_hash(self) -> Column:
        return xxhash64(*(col(field.name).cast(field.dataType) for field in self.keys))


def profile_keys(df: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Count rows and detect hot keys in a single job that reads only the key columns."""
    min_share = max(Fraction(1, 2 * get_shuffle_partitions(df)), _MIN_SHARE)
    hashed = df.select(xxhash64(*keys).alias("key_hash"))
    total, counts = 0, Counter()
    for summary in sketch_frequent_items(hashed, "key_hash", min_share).collect():
        total += summary.total
        counts.update(dict(summary.candidates))
    min_rows = int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    threshold = max(math.ceil(total * min_share), min_rows)
    hot_counts = {
        key_hash: count for key_hash, count in counts.items() if count >= threshold
    }
    if hot_counts:
        logger.info(
            "%d hot values of %s among %d rows", len(hot_counts), ", ".join(keys), total
        )
    return KeyProfile(StructType([df.schema[key] for key in keys]), total, hot_counts)


def reduce_hot_keys(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce the rows of hot keys with ``reduce_fn``, leaving all other rows unchanged.

    The result can safely be used in a window partitioned by the key.
    """
    profile = profile_keys(df, keys)
    if not profile.hot:
        return df
    return df.where(~profile.is_hot()).unionByName(
        reduce_fn(df.where(profile.is_hot()))
    )


def sketch_frequent_items(
    df: DataFrame, value_col: str, min_share: Fraction
) -> DataFrame:
    """Sketch a column, returning the ``total`` row count and ``candidates`` per merge group.

    Each candidate is a struct of an ``item`` and its ``count``, which is never underestimated.
    A value with ``min_share`` of all rows has that share in at least one group, so it is always
    included. There are at most ``MERGE_GROUPS * 2 / min_share`` candidates at any table size.
    """
    k = math.ceil(1 / min_share)
    bucketed = df.select(
        value_col, (spark_partition_id() % MERGE_GROUPS).alias("_group")
    )
    summaries = bucketed.groupBy("_group").agg(
        expr("count(*) AS total"),
        expr(f"approx_top_k(`{value_col}`, {2 * k}, {_COUNTERS_PER_VALUE * k}) AS top"),
    )
    return summaries.selectExpr(
        "total", f"filter(top, entry -> entry.count * {k} >= total) AS candidates"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
