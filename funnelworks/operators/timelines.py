"""Skew-resistant ordered computations per key, such as running sums and as-of joins.

A window partitioned by visitor or email would send the entire history of an uptime probe or a
front desk to one task, so only non-hot keys use such a window. Rows with hot keys are
range-partitioned by time into equal chunks, which are scanned independently and then combined
using one summary per chunk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from funnelworks.operators.frames import union_all
from funnelworks.operators.skew import KeyProfile, profile_keys
from funnelworks.runtime import materialize


@dataclass(frozen=True)
class PrecedingSum:
    """The running sum of a column over all preceding rows, or 0 if there are none."""

    value: str

    def scan(self, input_col: str, window: WindowSpec) -> Column:
        """Sum ``input_col`` over the preceding rows of the window."""
        return F.sum(input_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summarize(self, order_by: Sequence[str]) -> Column:
        """Return the chunk total to carry over to later chunks."""
        return F.sum(self.value)

    def stitch(self, local: Column, carry: Column) -> Column:
        """Add the sum carried over from earlier chunks to the chunk-local sum."""
        return zeroifnull(local) + zeroifnull(carry)


@dataclass(frozen=True)
class NearestValue:
    """The next non-null value of a column if ``after`` is true, otherwise the previous one."""

    value: str
    after: bool

    def scan(self, input_col: str, window: WindowSpec) -> Column:
        """Return the next or previous non-null value of ``input_col`` in the window."""
        return expr(
            f"{'lead' if self.after else 'lag'}(`{input_col}`) IGNORE NULLS"
        ).over(window)

    def summarize(self, order_by: Sequence[str]) -> Column:
        """Return the chunk's first non-null value if ``after`` is true, otherwise its last."""
        sort_key = when(col(self.value).isNotNull(), struct(*order_by))
        return (
            min_by(self.value, sort_key) if self.after else max_by(self.value, sort_key)
        )

    def stitch(self, local: Column, carry: Column) -> Column:
        """Return the chunk-local value, falling back to the one carried over from other chunks."""
        return coalesce(local, carry)


WindowMeasure = PrecedingSum | NearestValue


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add a column for each of the named window ``measures``, computed per non-null key.

    Rows with the same key that tie on ``order_by`` are treated as duplicates, and only one is
    kept. Unless a key ``profile`` is passed, this runs a job to detect the hot keys.
    """
    profile = profile or profile_keys(df, keys)
    if not profile.hot:
        return _scan_unchunked(df, keys, order_by, measures)
    non_hot = _scan_unchunked(df.where(~profile.is_hot()), keys, order_by, measures)
    return non_hot.union(
        _scan_in_chunks(df.where(profile.is_hot()), keys, order_by, measures)
    )


def asof_join_next(
    df: DataFrame, facts: DataFrame, *, key: str, row_id: str, at: str, moment: str
) -> DataFrame:
    """Forward as-of join: add the key's earliest ``moment`` at or after each row's ``at`` time."""
    timeline = _interleave(df, at, facts.select(key, moment).dropna(), moment)
    measures = {"_next": NearestValue(moment, after=True)}
    scanned = with_window_measures(
        timeline, [key], ["_at", "_is_fact", row_id], measures
    )
    return scanned.where("NOT _is_fact").select(*df.columns, col("_next").alias(moment))


def asof_join_totals(
    df: DataFrame, facts: DataFrame, *, key: str, row_id: str, at: str, moment: str
) -> DataFrame:
    """Backward as-of join: add the sums of the key's ``facts`` strictly before each row's time.

    ``facts`` contains the key, the timestamp column ``moment`` and the columns to sum.
    """
    value_cols = [name for name in facts.columns if name not in (key, moment)]
    valid_facts = facts.dropna(subset=[key, moment])
    totals = valid_facts.groupBy(key, moment).agg(
        *(F.sum(c).alias(f"_{c}") for c in value_cols)
    )
    scanned = with_window_measures(
        _interleave(df, at, totals, moment),
        [key],
        ["_at", "_is_fact", row_id],
        {name: PrecedingSum(f"_{name}") for name in value_cols},
        profile_keys(df.select(key).union(valid_facts.select(key)), [key]),
    )
    return scanned.where("NOT _is_fact").select(*df.columns, *value_cols)


def deduplicate_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order_by``. A later window in that order reuses the sort."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_first = row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")


def _scan_unchunked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    measure_cols = {
        name: measure.stitch(measure.scan(measure.value, window), lit(None))
        for name, measure in measures.items()
    }
    return deduplicate_ties(df, keys, order_by).withColumns(measure_cols)


def _scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same chunks.
    partitioned = df.dropDuplicates([*keys, *order_by]).repartitionByRange(
        *keys, *order_by
    )
    chunks = materialize(partitioned.withColumn("_chunk", spark_partition_id()))
    chunk_keys = [*keys, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")

    summaries = []
    carry_cols = {}
    local_cols = {}
    merged_cols = {}
    for name, measure in measures.items():
        carry_name = f"_carried_{name}"
        summaries.append(measure.summarize(order_by).alias(carry_name))
        carry_cols[carry_name] = measure.scan(carry_name, cross_chunk_window)
        local_cols[name] = measure.scan(measure.value, chunk_window)
        merged_cols[name] = measure.stitch(col(name), col(carry_name))

    # Safe to broadcast: at most one row per chunk plus one per hot key, regardless of input size.
    carry_df = chunks.groupBy(*chunk_keys).agg(*summaries).withColumns(carry_cols)
    scanned = chunks.withColumns(local_cols).join(
        broadcast(carry_df), chunk_keys, "left"
    )
    return scanned.withColumns(merged_cols).select(*df.columns, *measures)


def _interleave(df: DataFrame, at: str, facts: DataFrame, moment: str) -> DataFrame:
    """Union into one timeline where ``df`` rows sort before facts with the same timestamp."""
    return union_all(
        [
            df.withColumns({"_at": col(at), "_is_fact": lit(False)}),
            facts.withColumns({"_at": col(moment), "_is_fact": lit(True)}),
        ]
    )
