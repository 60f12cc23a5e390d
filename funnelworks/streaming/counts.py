"""Exact daily distinct counts over streams of events and form responses."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from funnelworks.functions.times import first_day_of
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up
from funnelworks.plans.leads import BUCKETS, classify_leads
from funnelworks.plans.traffic import MEASURES, select_measure_events
from funnelworks.runtime import materialize
from funnelworks.streaming.job import StreamJob

_FAR_FUTURE = datetime(9999, 1, 1)


class DailyDistinctCounts(StreamJob):
    """Count ``deliveries`` and distinct ``identities`` per group, day and value of ``label``.

    Previously seen identities are stored in a table partitioned by week. Each batch is
    deduplicated against only the affected weeks, and updates only the counts for its own days.
    """

    label: str

    def __init__(
        self, spark: SparkSession, folder: str, launch: Launch, by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, folder, launch, by)
        self._keys = [*by, "day", self.label]
        self._seen = self._table("seen", partition="week")
        self._counts = self._table("counts", merge=lambda df: add_up([df], self._keys))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        identity_counts = batch_df.groupBy(*self._keys, "identity").count()
        batch_counts = materialize(
            identity_counts.withColumn("week", first_day_of("week", "day"))
        )
        new_identities = batch_counts.drop("count")
        if self._seen.version:
            new_identities = materialize(self._seen.unknown(new_identities))
        increments = [
            batch_counts.selectExpr(*self._keys, "count AS deliveries"),
            new_identities.selectExpr(*self._keys, "1 AS identities"),
        ]
        # Commit the counts first: once the identities are stored, a replay would find none new.
        self._counts.add_batch(add_up(increments, self._keys), batch_id)
        self._seen.add_batch(new_identities, batch_id)

    def _one_column_per_label(self, labels: Iterable[str], count_col: str) -> DataFrame:
        columns = (
            when(col(self.label) == name, col(count_col)).alias(name) for name in labels
        )
        return add_up(
            [self.result().select(*self._by, "day", *columns)], [*self._by, "day"]
        )


class EventTrend(DailyDistinctCounts):
    """Count daily form views, site visitors and step visitors from a stream of product events."""

    label = "measure"

    def prepare(self, events: DataFrame) -> DataFrame:
        # Count future-dated events too. They appear in the result once ``as_of`` reaches their day.
        return select_measure_events(
            events, replace(self._launch, as_of=_FAR_FUTURE), by=self._by
        )

    def result(self) -> DataFrame:
        counts = self._counts.read().where(col("day") <= self._launch.today)
        return counts.selectExpr(*self._keys, "identities AS n")

    def daily_traffic(self) -> DataFrame:
        """Pivot the result to the schema of :func:`funnelworks.plans.traffic.daily_traffic`."""
        return self._one_column_per_label(MEASURES, "n")


class LeadBuckets(DailyDistinctCounts):
    """Count total and distinct daily leads per eligibility bucket from a stream of responses."""

    label = "bucket"

    def prepare(self, responses: DataFrame) -> DataFrame:
        return classify_leads(responses, self._launch).selectExpr(
            *self._keys, "token AS identity"
        )

    def result(self) -> DataFrame:
        counts = self._counts.read()
        return counts.selectExpr(
            *self._keys, "deliveries AS leads", "identities AS tokens"
        )

    def bucket_counts(self) -> DataFrame:
        """Pivot daily leads to the schema of :func:`funnelworks.plans.leads.bucket_counts`."""
        buckets = self._one_column_per_label(BUCKETS, "leads")
        return buckets.withColumn("completed", sum(map(col, BUCKETS)))
