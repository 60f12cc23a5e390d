"""Scopes that select which dashboards a job covers."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, stack

from funnelworks.launch import OVERALL
from funnelworks.operators.frames import df_from_values, union_all


class Scope(Enum):
    """A set of dashboards. The overall dashboard covers all users; the others, one segment each."""

    OVERALL = "overall"
    SEGMENTS = "segments"
    EVERY = "every"
    # Dashboards queried from the event service, with traffic taken from its API responses.
    PULLED = "pulled"

    @property
    def by(self) -> list[str]:
        """The grouping columns for source rows."""
        return [] if self is Scope.OVERALL else ["segment"]

    def assign(self, df: DataFrame) -> DataFrame:
        """Emit each source row once per in-scope dashboard ``segment`` that it contributes to."""
        if self in (Scope.OVERALL, Scope.SEGMENTS):
            return df
        target_segments = stack(lit(2), lit(OVERALL), nullif("segment", lit(OVERALL)))
        return self.own(df.withColumn("segment", target_segments))

    def label(self, counts: DataFrame) -> DataFrame:
        """Assign counts grouped on the :attr:`by` columns to their dashboards."""
        return (
            self.own(counts) if self.by else counts.withColumn("segment", lit(OVERALL))
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``segment`` is valid for this scope."""
        segment = col("segment")
        predicates = {
            Scope.OVERALL: segment == OVERALL,
            Scope.SEGMENTS: segment != OVERALL,
        }
        return df.where(predicates.get(self, segment.isNotNull()))

    def dashboards(self, spark: SparkSession, *tables: DataFrame) -> DataFrame:
        """Return one row per dashboard in scope, taking the segment names from ``tables``."""
        overall = df_from_values(spark, "segment", [OVERALL])
        if self is Scope.OVERALL:
            return overall
        segment_sources = [overall, *tables] if self is Scope.EVERY else tables
        return self.own(
            union_all(table.select("segment") for table in segment_sources)
        ).distinct()
