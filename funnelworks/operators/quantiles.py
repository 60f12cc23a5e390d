"""Exact medians that, unlike ``F.median``, neither sort a group nor hold it in memory."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, shiftright

# Each pass resolves 16 more bits. For microseconds, the first bins are 72 minutes wide.
_BIN_SHIFTS = (32, 16, 0)


def exact_medians(
    df: DataFrame, group_col: str, groups: Sequence, value_col: str
) -> DataFrame:
    """Compute the ``median`` of an integer column for each of ``groups`` with non-null values.

    A coarse histogram locates the bins holding the two middle values, then progressively finer
    histograms refine only those bins. Only histograms are shuffled, and two rows per listed group
    are broadcast. ``df`` is read three times, so it should be materialized.
    """
    values = df.select(group_col, col(value_col).alias("_value")).where(
        col(group_col).isin(list(groups)) & col("_value").isNotNull()
    )
    coarse = _histogram(values, [group_col], _BIN_SHIFTS[0])
    with_totals = coarse.withColumn(
        "_total", F.sum("count").over(Window.partitionBy(group_col))
    )
    middle_ranks = (
        "posexplode(array((_total - 1) div 2, _total div 2)) AS (_middle, _rank)"
    )
    targets = _locate_rank_bins(with_totals.selectExpr("*", middle_ranks), group_col)
    for prev_shift, shift in pairwise(_BIN_SHIFTS):
        binned = values.withColumn("_bin", shiftright("_value", prev_shift))
        matched = binned.join(broadcast(targets), [group_col, "_bin"])
        targets = _locate_rank_bins(
            _histogram(matched, [group_col, "_middle", "_rank"], shift), group_col
        )
    return targets.groupBy(group_col).agg(avg("_bin").alias("median"))


def _histogram(values: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    return values.groupBy(*keys, shiftright("_value", shift).alias("_bin")).count()


def _locate_rank_bins(histogram: DataFrame, group_col: str) -> DataFrame:
    """Return the bin containing each target rank, and the relative rank within that bin."""
    window = Window.partitionBy(group_col, "_middle").orderBy("_bin")
    preceding_count = F.sum("count").over(window) - col("count")
    ranked = histogram.withColumn("_rank", col("_rank") - preceding_count)
    return ranked.where("_rank >= 0 AND _rank < count").select(
        group_col, "_middle", "_bin", "_rank"
    )
