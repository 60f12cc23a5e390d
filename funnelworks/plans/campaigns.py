"""Email campaign metrics: totals over each pull's 45-day window, and daily history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from funnelworks.functions.numbers import percent
from funnelworks.functions.times import first_day_of
from funnelworks.operators.aggregates import add_up, latest_per_key
from funnelworks.operators.joins import salted_join
from funnelworks.sources.pulls import (
    CAMPAIGN_KEY,
    CAMPAIGN_SERIES,
    CAMPAIGN_TOTALS,
    PULL_ORDER,
    filter_campaign_pulls,
    read_campaign_days,
    read_campaign_totals,
)

# Map each rate to its (numerator, denominator) columns.
_RATES = {
    "delivery_pct": ("delivered", "sent"),
    "open_pct": ("opened", "delivered"),
    "click_pct": ("clicked", "delivered"),
    "conversion_pct": ("converted", "delivered"),
    "unsubscribe_pct": ("unsubscribed", "delivered"),
}


def catalog_per_dashboard(dashboards: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Cross join dashboards with the configured campaigns, since every dashboard shows them all."""
    return dashboards.crossJoin(campaigns)


def campaign_report(catalog: DataFrame, pulls: DataFrame) -> DataFrame:
    """Join the latest pull's six totals to a campaign catalog that has a ``segment`` column.

    If that pull is missing or invalid, ``ok`` is false and the totals are 0. Only the latest pulls
    are parsed.
    """
    latest_pulls = latest_per_key(
        filter_campaign_pulls(pulls), CAMPAIGN_KEY, PULL_ORDER
    )
    return (
        catalog.join(read_campaign_totals(latest_pulls), list(CAMPAIGN_KEY), "left")
        .selectExpr(*catalog.columns, "totals.*", "totals IS NOT NULL AS ok")
        .fillna(0, CAMPAIGN_TOTALS)
    )


def successful_pull_totals(pulls: DataFrame) -> DataFrame:
    """Return the six totals for every successful campaign pull."""
    totals = read_campaign_totals(filter_campaign_pulls(pulls)).where(
        "totals IS NOT NULL"
    )
    return totals.select(*CAMPAIGN_KEY, *PULL_ORDER, "totals.*")


def newest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest :func:`successful_pull_totals` row for each dashboard and campaign."""
    return latest_per_key(totals, CAMPAIGN_KEY, PULL_ORDER)


def latest_successful_totals(pulls: DataFrame) -> DataFrame:
    """Return the latest successful totals and ``failures_since`` per dashboard and campaign."""
    attempts = filter_campaign_pulls(pulls).select(
        *CAMPAIGN_KEY, struct(*PULL_ORDER).alias("attempt")
    )
    is_newer = col("pull_id").isNull() | (col("attempt") > struct(*PULL_ORDER))
    return (
        salted_join(
            attempts, newest_totals(successful_pull_totals(pulls)), CAMPAIGN_KEY, "left"
        )
        .groupBy(*CAMPAIGN_KEY, "pull_id", *CAMPAIGN_TOTALS)
        .agg(count_if(is_newer).alias("failures_since"))
        .fillna(0, CAMPAIGN_TOTALS)
    )


def latest_daily_metrics(pulls: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metric per dashboard, campaign and day.

    Each value is a struct of the ``PULL_ORDER`` columns followed by the count ``n``, so taking
    the maximum selects the most recent pull.
    """
    metric_aggs = (
        F.max(when(col(name).isNotNull(), struct(*PULL_ORDER, col(name).alias("n"))))
        for name in CAMPAIGN_SERIES
    )
    grouped_by_day = read_campaign_days(filter_campaign_pulls(pulls)).groupBy(
        "day", *CAMPAIGN_KEY
    )
    return grouped_by_day.agg(*metric_aggs).toDF("day", *CAMPAIGN_KEY, *CAMPAIGN_SERIES)


def daily_history(daily_metrics: DataFrame) -> DataFrame:
    """Extract the counts from the structs returned by :func:`latest_daily_metrics`."""
    counts = (col(f"{name}.n").alias(name) for name in CAMPAIGN_SERIES)
    return daily_metrics.select(*CAMPAIGN_KEY, "day", *counts)


def weekly_rates(history: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_history` into six totals and five rates per campaign and week.

    To match the dashboard, ``sent`` falls back to ``attempted`` for weeks with no reported sends.
    """
    weekly = history.withColumn("week", first_day_of("week", "day")).drop("day")
    totals = add_up([weekly], [*CAMPAIGN_KEY, "week"])
    return (
        totals.withColumn("sent", expr("IF(sent = 0, attempted, sent)"))
        .drop("attempted")
        .withColumns({rate: percent(*ratio) for rate, ratio in _RATES.items()})
    )
