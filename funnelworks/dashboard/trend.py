"""The daily trend: one row per dashboard, date and side, with ten measures.

Each dashboard has only a few rows per calendar day regardless of traffic volume, so these jobs can
partition by segment without skew.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from funnelworks.dashboard.layout import LIVE_MEASURES, TREND_MEASURES
from funnelworks.functions.numbers import percent
from funnelworks.functions.rules import first_match
from funnelworks.functions.times import first_day_of
from funnelworks.launch import SIDES, Launch
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.frames import (
    with_pushdown_barrier,
    explode_records,
    union_all,
)
from funnelworks.operators.series import date_spine
from funnelworks.plans.milestones import DAILY_MEASURES

TREND_KEY = ("segment", "trend_date", "side")

# Each value is compared with the median of the preceding BASELINE_DAYS days, if enough of them are
# non-null. Differences up to NOISE_ALLOWANCE are never flagged.
BASELINE_DAYS = 14
MIN_BASELINE_VALUES = 7
NOISE_ALLOWANCE = 2


def merge_fresh_series(
    published: DataFrame,
    fresh: Mapping[str, DataFrame],
    dashboards: DataFrame,
    launch: Launch,
) -> DataFrame:
    """Extract the daily series from the builder outputs and apply :func:`upsert_trend`."""
    series, passthrough_measures = [], DAILY_MEASURES
    if "pages" in fresh:
        series.append(fresh["pages"])
        passthrough_measures += ("op", "web")
    if "traffic" in fresh and "op" in fresh["traffic"].columns:
        series.append(
            fresh["traffic"].where("op + web > 0").select("segment", "day", "op", "web")
        )
    if "leads" in fresh:
        dated_leads = fresh["leads"].where("day IS NOT NULL")
        series.append(
            dated_leads.selectExpr(
                "segment", "day", "completed AS ld", "eligible AS el"
            )
        )
    if "milestones" in fresh:
        zero_measures = dict.fromkeys(DAILY_MEASURES, lit(0))
        spine = date_spine(dashboards, launch.start, launch.today).withColumns(
            zero_measures
        )
        series += [fresh["milestones"], spine]
    return upsert_trend(published, series, dashboards, passthrough_measures)


def upsert_trend(
    published: DataFrame,
    series: Sequence[DataFrame],
    dashboards: DataFrame,
    passthrough_measures: Sequence[str] = DAILY_MEASURES,
) -> DataFrame:
    """Upsert the dashboards' incoming daily series into the published trend, per measure.

    For each day in any series, missing sides are inserted as zeros. On the new side,
    ``passthrough_measures`` are overwritten where their series has that day. Other measures are
    overwritten with gaps filled as 0, unless the segment has no positive value for them: an
    all-zero or missing series is treated as a source failure. Nothing else is updated or deleted.
    ``changed`` flags inserted or modified rows.
    """
    if not series:
        return published.select(
            *TREND_KEY, *TREND_MEASURES, lit(False).alias("changed")
        )
    incoming = union_all(series)
    measures = [name for name in TREND_MEASURES if name in incoming.columns]

    def build_update_expr(name: str) -> Column:
        if name in passthrough_measures:
            return col(name)
        has_positive_value = F.max(name).over(Window.partitionBy("segment")) > 0
        return when(has_positive_value, zeroifnull(name)).alias(name)

    def build_merge_sql(name: str) -> str:
        update_sql = f"fresh.{name}" if name in measures else "NULL"
        return f"coalesce({update_sql}, IF(stored IS NULL, 0, stored.{name})) AS {name}"

    updates = (
        incoming.repartition("segment")
        .groupBy("segment", col("day").alias("trend_date"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(dashboards, "segment", "left_semi")
        .withColumn("fresh", struct(*map(build_update_expr, measures)))
        .selectExpr(
            "segment",
            "trend_date",
            "stack(2, 'new', fresh, 'old', NULL) AS (side, fresh)",
        )
    )
    return (
        published.select(*TREND_KEY, struct(*TREND_MEASURES).alias("stored"))
        .join(updates, list(TREND_KEY), "full")
        .selectExpr(*TREND_KEY, *map(build_merge_sql, TREND_MEASURES), "stored")
        .withColumn("changed", ~struct(*TREND_MEASURES).eqNullSafe(col("stored")))
        .drop("stored")
    )


def sum_measures_since(
    trend: DataFrame, start_date: date, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Sum the new side from ``start_date`` on, as ``daily_sum`` per dashboard and ``measure``."""
    totals = add_up(
        [_filter_new_side_since(trend, start_date).select("segment", *measures)],
        ["segment"],
    )
    return totals.unpivot("segment", list(measures), "measure", "daily_sum")


def compare_periods(trend: DataFrame, launch: Launch) -> DataFrame:
    """Return each measure's monthly totals for the new and old sides, with the percent change."""
    sum_exprs = (
        expr(f"coalesce(sum(IF(side = '{side}', {name}, 0)), 0) AS {side}_{name}")
        for name in TREND_MEASURES
        for side in SIDES
    )
    monthly_totals = (
        trend.where((col("trend_date") >= launch.start) & col("side").isin(*SIDES))
        .groupBy("segment", first_day_of("month", "trend_date").alias("month_start"))
        .agg(*sum_exprs)
    )
    records = (
        {
            "measure": name,
            "new_total": col(f"new_{name}"),
            "old_total": col(f"old_{name}"),
        }
        for name in TREND_MEASURES
    )
    change_pct = percent(col("new_total") - col("old_total"), "old_total")
    return explode_records(
        monthly_totals, ["segment", "month_start"], records
    ).withColumn("change_pct", change_pct)


def detect_anomalies(trend: DataFrame, launch: Launch) -> DataFrame:
    """Return daily values below half, or above twice, the median of the preceding two weeks."""
    date_window = Window.partitionBy("segment").orderBy(unix_date("trend_date"))
    trailing_values = collect_list(struct(*LIVE_MEASURES)).over(
        date_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    observations = explode_records(
        _filter_new_side_since(trend, launch.start).withColumn(
            "before", trailing_values
        ),
        ["segment", "trend_date"],
        (
            {"measure": m, "observed": col(m), "past": col(f"before.{m}")}
            for m in LIVE_MEASURES
        ),
    )

    # The median lies between the min and max, so most rows can be filtered out before sorting.
    observed = col("observed").cast("double")
    candidates = observations.where(
        (observed + NOISE_ALLOWANCE < array_max("past"))
        | (observed - NOISE_ALLOWANCE > array_min("past"))
    )
    with_sorted_history = with_pushdown_barrier(
        candidates, "past", sort_array(array_compact("past"))
    )
    median_sql = (
        "(double(past[int((size(past) - 1) / 2)]) + past[int(size(past) / 2)]) / 2"
    )
    baseline = when(array_size("past") >= MIN_BASELINE_VALUES, expr(median_sql))
    anomaly_rules = {"drop": observed < baseline / 2, "spike": observed > baseline * 2}
    return (
        with_sorted_history.where(F.abs(observed - baseline) > NOISE_ALLOWANCE)
        .withColumns({"baseline": baseline, "kind": first_match(anomaly_rules)})
        .where("kind IS NOT NULL")
        .select("segment", "measure", "trend_date", "observed", "baseline", "kind")
    )


def _filter_new_side_since(trend: DataFrame, start_date: date) -> DataFrame:
    return trend.where((col("side") == "new") & (col("trend_date") >= start_date))
