"""Load the raw event log and restate stored daily counts for late-arriving events."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, to_date

from funnelworks.functions.rules import first_match, holds
from funnelworks.functions.times import in_date_range, interval_lit, period_start
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.skew import reduce_hot_keys
from funnelworks.plans.traffic import daily_event_counts
from funnelworks.runtime import run_concurrently, materialize
from funnelworks.sources.stored import StoredTable

# A day is first published in full at 06:00 the next morning.
LATE_ARRIVAL_THRESHOLD = timedelta(days=1, hours=6)

_EVENT_KEY = ["day", "event_id"]


class EventLog:
    """A deduplicated event store.

    Valid events go to ``loaded``, partitioned by day, and invalid ones to ``quarantine`` with their
    outcome. Each load inserts only new events, recording their delivery count in ``copies``. If a
    later load contains more copies of an event, ``repeats`` stores the difference.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self._spark = spark
        self.loaded = StoredTable(
            spark,
            f"{store}/events",
            partition="day",
            arrange=lambda partitioned_df: partitioned_df,
        )
        merge_max_copies = partial(_deduplicate_events, tally=F.max)
        self.quarantine = StoredTable(
            spark, f"{store}/quarantine", merge=merge_max_copies
        )
        self.repeats = StoredTable(spark, f"{store}/repeats", merge=merge_max_copies)

    def load(self, events: DataFrame) -> None:
        """Load raw events with no lateness cutoff, reading stored IDs only for affected days."""
        incoming = events.withColumns({"day": to_date("ts"), "copies": expr("1L")})
        incoming = reduce_hot_keys(incoming, ["event_id"], _deduplicate_events)
        is_valid = col("ts").isNotNull() & holds(col("event_name") != "")
        outcome = first_match({"no_time": col("ts").isNull()}, "no_name")
        invalid_events = incoming.where(~is_valid).withColumn("outcome", outcome)
        write_tasks = {
            "loaded": lambda: self._add_usable(incoming.where(is_valid)),
            "quarantine": lambda: self.quarantine.add_batch(
                _deduplicate_events(invalid_events)
            ),
        }
        run_concurrently(self._spark, write_tasks)

    def summary(self) -> DataFrame:
        """Count stored ``events`` and dropped duplicates (``extra_copies``) per outcome and day.

        For an event seen in several loads, only the load with the most copies is counted.
        """
        count_exprs = "1 AS events", "copies - 1 AS extra_copies"
        dfs = [
            self.loaded.read().selectExpr("'loaded' AS outcome", "day", *count_exprs),
            self.quarantine.read().selectExpr("outcome", "day", *count_exprs),
        ]
        if self.repeats.version:
            extra_copies = self.repeats.read()
            dfs.append(
                extra_copies.selectExpr(
                    "'loaded' AS outcome", "day", "copies AS extra_copies"
                )
            )
        return add_up(dfs, ["outcome", "day"])

    def _add_usable(self, incoming: DataFrame) -> None:
        if self.loaded.version:
            incoming_counts = materialize(
                _deduplicate_events(incoming.select(*_EVENT_KEY, "copies"))
            )
            stored = self.loaded.read_matching(incoming_counts.select(*_EVENT_KEY))
            stored_counts = stored.selectExpr(*_EVENT_KEY, "copies AS stored")
            matched = materialize(incoming_counts.join(stored_counts, _EVENT_KEY))
            extra_copies = matched.selectExpr(*_EVENT_KEY, "copies - stored AS copies")
            self.repeats.add_batch(extra_copies.where("copies > 0"))
            incoming = incoming.join(matched, _EVENT_KEY, "left_anti").select(
                *incoming.columns
            )
        # One shuffle co-locates duplicates and gives each write task a balanced, narrow day range.
        self.loaded.add_batch(
            _deduplicate_events(incoming.repartitionByRange(*_EVENT_KEY))
        )


class DailyEventCounts:
    """Stored event and visitor counts per day and event name, partitioned by day."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        # Each day has few rows, so without repartitioning one task would write every partition.
        num_partitions = spark.sparkContext.defaultParallelism
        self.table = StoredTable(
            spark,
            store,
            partition="day",
            arrange=lambda df: df.repartition(num_partitions, "day"),
        )

    def publish(self, events: DataFrame) -> None:
        """Overwrite the whole table with counts computed from ``events``."""
        self.table.replace(daily_event_counts(events))

    def restate(self, late_events: DataFrame, all_events: DataFrame) -> None:
        """Recompute only the day partitions affected by ``late_events``, using ``all_events``.

        Distinct visitor counts are not additive: a late event's visitor may already be counted.
        The collected days, bounded by the calendar, form a filter that prunes the event scan.
        """
        day = to_date("ts")
        affected_days = [
            row[0] for row in late_events.select(day).dropna().distinct().collect()
        ]
        if affected_days:
            is_affected = in_date_range(
                "ts", min(affected_days), max(affected_days)
            ) & day.isin(affected_days)
            self.table.replace_partitions(
                daily_event_counts(all_events.where(is_affected))
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return previous and current counts where the event count has risen since ``version``."""
        join_keys = ["day", "event_name"]
        previous = self.table.read(version).toDF(
            *join_keys, "first_events", "first_visitors"
        )
        current = self.table.read().toDF(*join_keys, "final_events", "final_visitors")
        return (
            previous.join(current, join_keys, "right")
            .fillna(0)
            .where("final_events > first_events")
        )


def is_late() -> Column:
    """Return whether an event arrived after its day was first published."""
    return col("received_at") >= period_start("day", "ts") + interval_lit(
        LATE_ARRIVAL_THRESHOLD
    )


def _deduplicate_events(
    events: DataFrame, tally: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Return one row per event, aggregating ``copies`` with ``tally``."""
    first_values = (
        first(name).alias(name) for name in events.drop(*_EVENT_KEY, "copies").columns
    )
    deduplicated = events.groupBy(*_EVENT_KEY).agg(
        *first_values, tally("copies").alias("copies")
    )
    return deduplicated.select(*events.columns)
