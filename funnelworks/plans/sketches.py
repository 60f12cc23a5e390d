"""Visitor metrics from bounded-size sketches, for event logs too large to shuffle."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
)

from funnelworks.functions.times import first_day_of
from funnelworks.launch import Launch
from funnelworks.operators.frames import explode_records
from funnelworks.operators.skew import sketch_frequent_items
from funnelworks.runtime import checkpoint

# HyperLogLog with 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
HEAVY_HITTER_SHARE = Fraction(1, 1000)


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable visitor HLL ``sketch`` per event name and day, including future days."""
    visits = events.where(
        "visitor_id IS NOT NULL AND event_name IS NOT NULL AND ts IS NOT NULL"
    )
    sketch = hll_sketch_agg("visitor_id", HLL_LG_CONFIG_K).alias("sketch")
    return visits.groupBy(to_date("ts").alias("day"), "event_name").agg(sketch)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by event name and day. A visitor in multiple sketches is counted once."""
    return sketches.groupBy("day", "event_name").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_visitors(sketches: DataFrame, launch: Launch) -> DataFrame:
    """Estimate daily, weekly, monthly and total unique visitors per event name from sketches."""
    periods = [
        *(
            {"unit": u, "period_start": first_day_of(u, "day")}
            for u in ("day", "week", "month")
        ),
        {"unit": "total", "period_start": launch.start},
    ]
    in_range = sketches.where(col("day").between(launch.start, launch.today))
    return (
        explode_records(in_range, ["event_name", "sketch"], periods)
        .groupBy("event_name", "unit", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def find_heavy_hitters(
    events: DataFrame, min_share: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return visitors that account for at least ``min_share`` of all rows, with their row counts.

    Frequent-item sketches yield a bounded candidate set. A second scan of the same column counts
    only those candidates, so other visitors are never shuffled.
    """
    visits = events.select("visitor_id").where("visitor_id IS NOT NULL")
    sketches = checkpoint(sketch_frequent_items(visits, "visitor_id", min_share))
    candidates = sketches.selectExpr("explode(candidates.item) AS visitor_id")
    return (
        visits.join(broadcast(candidates), "visitor_id", "left_semi")
        .groupBy("visitor_id")
        .agg(count("*").alias("rows_estimate"))
        .withColumn("total_rows", sketches.agg(F.sum("total")).scalar())
        .where(
            col("rows_estimate") * min_share.denominator
            >= col("total_rows") * min_share.numerator
        )
    )
