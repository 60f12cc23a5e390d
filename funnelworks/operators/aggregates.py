"""Aggregations with map-side combining, so a hot key shuffles one row per input task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, max_by, shiftright, struct

from funnelworks.operators.frames import union_all


def add_up(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, defaulting to 0.

    This merges counts from several sources in one shuffle, whereas outer joins would need one
    each and would not match null keys. An input with only key columns adds those keys with zeros.
    With no keys, the result always has exactly one row.
    """
    unioned = union_all(dfs)
    sums = (
        f"coalesce(sum(`{c}`), 0) AS `{c}`" for c in unioned.columns if c not in keys
    )
    return unioned.groupBy(*keys).agg(*map(expr, sums))


def conditional_counts(
    df: DataFrame, conditions: Mapping[str, Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per group that match each named condition (a Column or SQL expression)."""
    counts = (
        count_if(expr(condition) if isinstance(condition, str) else condition).alias(
            name
        )
        for name, condition in conditions.items()
    )
    return df.groupBy(*by).agg(*counts)


def distinct_counts(
    df: DataFrame, measures: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct counts of the integer ``identity`` per group and ``measure``.

    Ids are packed into buckets of 64 consecutive values, with one shuffled row per bucket and one
    bitmap per measure. Sequential ids, such as event ids, therefore compress well before the
    shuffle, and a sparse id takes one row regardless of how many measures count it.
    """
    mask = "shiftleft(1L, int(identity & 63))"
    bit_counts = []
    totals = []
    for i, name in enumerate(measures):
        bit_counts.append(
            expr(f"bit_count(bit_or(IF(measure = '{name}', {mask}, 0))) AS _ids{i}")
        )
        totals.append(expr(f"coalesce(sum(_ids{i}), 0) AS `{name}`"))
    buckets = df.groupBy(*by, shiftright("identity", 6)).agg(*bit_counts)
    return buckets.groupBy(*by).agg(*totals)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``, with nulls first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    output_cols = (name if name in keys else f"_latest.{name}" for name in df.columns)
    return df.groupBy(*keys).agg(latest).select(*output_cols)


def earliest_per_key(times: DataFrame, key: str) -> DataFrame:
    """Return one row per key with the minimum non-null value of every other column."""
    min_exprs = (F.min(name).alias(name) for name in times.columns if name != key)
    return times.groupBy(key).agg(*min_exprs)
