"""Data quality checks. They fall back to the last good value or warn, but never block a publish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from funnelworks.dashboard.layout import MEASURE_TO_STAGE
from funnelworks.dashboard.trend import sum_measures_since
from funnelworks.functions.rules import first_match
from funnelworks.launch import Launch
from funnelworks.sources.pulls import CAMPAIGN_KEY, CAMPAIGN_TOTALS

# A running total is rejected if it falls below the floor or drops by more than this fraction.
FLOOR = 1
MAX_DROP = 0.5

# Allowed difference between the sum of a daily series and its funnel total. The larger one applies.
ABSOLUTE_TOLERANCE = 2
RELATIVE_TOLERANCE = 0.02


def is_steep_drop(
    fresh: Column, previous: Column, max_drop: float = MAX_DROP
) -> Column:
    """Check whether a positive value dropped by strictly more than the ``max_drop`` fraction."""
    return (previous > 0) & (fresh < previous * (1 - max_drop))


def guard_reason(
    fresh: Column, previous: Column, floor: int = FLOOR, max_drop: float = MAX_DROP
) -> Column:
    """Return the rejection reason, "zero" or "drop", or null if accepted or an input is null."""
    reasons = {
        "zero": (fresh < floor) & (previous >= floor),
        "drop": is_steep_drop(fresh, previous, max_drop),
    }
    return first_match(reasons)


def guarded_value(fresh: Column, previous: Column, **thresholds: float) -> Column:
    """Return the fresh count if accepted, else the previous value truncated to a whole number."""
    is_accepted = guard_reason(fresh, previous, **thresholds).isNull()
    return when(is_accepted, fresh).otherwise(previous - previous % 1)


def apply_sanity_guard(
    counts: DataFrame, previous_counts: DataFrame, **thresholds: float
) -> DataFrame:
    """Validate each ``fresh`` count against the ``previous`` value for the same key.

    Adds ``published``, the value to publish, and ``reason``, set when the fresh count is rejected.
    """
    fresh = col("fresh")
    previous = col("previous")
    guard_columns = {
        "published": guarded_value(fresh, previous, **thresholds),
        "reason": guard_reason(fresh, previous, **thresholds),
    }
    join_keys = [name for name in previous_counts.columns if name != "previous"]
    return counts.join(previous_counts, join_keys, "left").withColumns(guard_columns)


def reconcile_totals(
    trend: DataFrame,
    stages: DataFrame,
    launch: Launch,
    absolute: float = ABSOLUTE_TOLERANCE,
    relative: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Compare each daily measure's sum with the ``total`` of its funnel ``stage``, if not null.

    ``warn`` is true if the difference exceeds both tolerances.
    """
    stage = col("stage")
    measure = first_match(
        {name: stage == stage_name for name, stage_name in MEASURE_TO_STAGE.items()}
    )
    totals = stages.where(
        stage.isin(*MEASURE_TO_STAGE.values()) & col("total").isNotNull()
    )
    daily_sums = sum_measures_since(trend, launch.start, list(MEASURE_TO_STAGE))
    tolerance = greatest(lit(absolute), col("total") * relative)
    return (
        totals.withColumn("measure", measure)
        .join(daily_sums, ["segment", "measure"], "left")
        .selectExpr(
            "segment",
            "measure",
            "stage",
            "coalesce(daily_sum, 0) AS daily_sum",
            "total",
        )
        .withColumn("warn", expr("abs(daily_sum - total)") > tolerance)
    )


def keep_last_good_campaigns(report: DataFrame, published: DataFrame) -> DataFrame:
    """Replace the zeros from failed pulls in the campaign report with the last published totals."""
    previous_totals = published.select(
        *CAMPAIGN_KEY, struct(*CAMPAIGN_TOTALS).alias("last")
    )
    totals = {
        name: expr(f"IF(ok OR last IS NULL, {name}, last.{name})")
        for name in CAMPAIGN_TOTALS
    }
    return (
        report.join(previous_totals, list(CAMPAIGN_KEY), "left")
        .withColumns(totals)
        .select(*report.columns)
    )
