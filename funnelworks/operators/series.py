"""Daily time series: DataFrames with grouping columns, a ``day`` and one column per measure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, to_date, when

from funnelworks.functions.times import timestamp_lit
from funnelworks.operators.aggregates import (
    add_up,
    conditional_counts,
    earliest_per_key,
)
from funnelworks.operators.frames import df_from_values, single_row_df


def date_spine(groups: DataFrame, start: date, end: date) -> DataFrame:
    """Repeat each row of ``groups`` per day in the inclusive range; no rows if it is empty."""
    days = sequence(lit(start), lit(end))
    return groups.where(lit(start <= end)).withColumn("day", explode(days))


def daily_count(
    df: DataFrame, ts_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by the date of ``ts_col``."""
    return df.groupBy(*by, to_date(ts_col).alias("day")).agg(
        count("*").alias(output_col)
    )


def active_days(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Return the distinct (key, day) pairs."""
    return df.select(key, to_date(ts_col).alias("day")).distinct()


def first_timestamps_per_key(df: DataFrame, key: str, since: date) -> DataFrame:
    """Return each column's earliest timestamp per key, ignoring values before ``since``."""
    masked = {
        c: when(col(c) >= timestamp_lit(since), col(c)) for c in df.columns if c != key
    }
    return earliest_per_key(df.withColumns(masked), key)


def count_by_day(
    df: DataFrame, ts_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by the date of each timestamp column, producing one measure per column."""
    date_cols = [to_date(name).alias(name) for name in ts_cols]
    unpivoted = df.unpivot(list(by), date_cols, "measure", "day").where(
        "day IS NOT NULL"
    )
    conditions = {name: col("measure") == name for name in ts_cols}
    return conditional_counts(unpivoted, conditions, [*by, "day"])


def fill_calendar(
    series: Sequence[DataFrame], start: date, end: date, groups: DataFrame | None = None
) -> DataFrame:
    """Merge sparse series onto a date spine from ``start`` to ``end``, filling gaps with 0.

    Grouped series require ``groups``, with one row per group that should cover the full range.
    """
    groups = single_row_df(series[0].sparkSession) if groups is None else groups
    filled = add_up([date_spine(groups, start, end), *series], [*groups.columns, "day"])
    return filled.where(col("day").between(start, end))


def count_active_spans_by_day(
    spans: DataFrame, measures: Sequence[str], start: date, end: date
) -> DataFrame:
    """Count the active spans of each measure for every day in the range.

    A span has a ``measure`` and covers the dates ``[since, until)``. ``since`` must not precede
    ``start``, and a null ``until`` means open-ended. Each span contributes only a +1 and a -1
    delta regardless of its length, and the running sum processes one row per measure and day.
    """
    deltas = spans.selectExpr(
        "measure", "stack(2, since, 1, until, -1) AS (day, change)"
    )
    daily = fill_calendar(
        [deltas], start, end, df_from_values(spans.sparkSession, "measure", measures)
    )
    active_count = F.sum("change").over(Window.partitionBy("measure").orderBy("day"))
    pivot_cols = (
        F.max(when(col("measure") == name, col("level"))).alias(name)
        for name in measures
    )
    return daily.withColumn("level", active_count).groupBy("day").agg(*pivot_cols)
