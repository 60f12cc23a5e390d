"""A per-key running fold (prefix scan) for state that built-in window functions cannot express."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    when,
)

from funnelworks.operators.timelines import PrecedingSum, with_window_measures
from funnelworks.runtime import materialize

BLOCK_ROWS = 32

CombineFn = Callable[[Column, Column], Column]


def running_fold(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    combine: CombineFn,
) -> DataFrame:
    """Replace ``state_col`` with its cumulative fold per key, including the current row.

    ``combine(earlier, later)`` must be associative; null states are skipped. Rows are folded in
    fixed-size blocks and the block results are folded recursively, so no task ever holds more
    than one block of a key. ``df`` is read several times and should be materialized.
    """

    def null_safe_combine(earlier: Column, later: Column) -> Column:
        either_null = earlier.isNull() | later.isNull()
        return when(either_null, coalesce(earlier, later)).otherwise(
            combine(earlier, later)
        )

    max_rows = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    with_ones = df.withColumn("_one", lit(1))
    ranked = with_window_measures(
        with_ones, keys, order_by, {"_rank": PrecedingSum("_one")}
    )
    return _fold_blocks(
        ranked, keys, state_col, null_safe_combine, max_rows - 1
    ).select(*df.columns)


def _fold_blocks(
    ranked: DataFrame,
    keys: Sequence[str],
    state_col: str,
    combine: CombineFn,
    max_rank: int,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy("_rank")
    null_state = lit(None).cast(ranked.schema.toNullable()[state_col].dataType)
    folded = ranked.withColumn("_block", expr(f"_rank div {BLOCK_ROWS}")).withColumn(
        state_col,
        aggregate(collect_list(state_col).over(block_window), null_state, combine),
    )
    if max_rank < BLOCK_ROWS:
        return folded

    folded = materialize(folded)
    totals = folded.groupBy(*keys, "_block").agg(
        max_by(state_col, "_rank").alias(state_col)
    )
    block_prefixes = _fold_blocks(
        totals.withColumnRenamed("_block", "_rank"),
        keys,
        state_col,
        combine,
        max_rank // BLOCK_ROWS,
    )
    carry_in = block_prefixes.selectExpr(
        *keys, "_rank + 1 AS _block", f"{state_col} AS _carried"
    )
    joined = folded.join(carry_in, [*keys, "_block"], "left")
    return joined.withColumn(state_col, combine(col("_carried"), col(state_col))).drop(
        "_carried"
    )
