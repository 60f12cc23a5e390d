"""Maintain each subscription's active and cancelled periods from the billing change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelworks.plans.billing import filter_valid_changes, build_subscription_periods
from funnelworks.runtime import materialize
from funnelworks.streaming.job import StreamJob
from funnelworks.streaming.revisions import KeyedTable


class SubscriptionHistory(StreamJob):
    """Subscription periods (SCD Type 2), which arbitrarily late changes can split, shift or merge.

    Micro-batches only append to a change log. ``settle`` then recomputes the periods of the
    subscriptions changed since the last revision and writes the periods that differ.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._changes = self._table("changes")
        self._periods = KeyedTable(
            spark, f"{state_dir}/periods", ["subscription_id", "valid_from"]
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return filter_valid_changes(changes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.add_batch(batch_df.withColumn("batch", lit(batch_id)), batch_id)

    def settle(self) -> None:
        last_revision = self._periods.revision
        latest_batch_id = self._changes.last_batch
        if last_revision < latest_batch_id:
            new_changes = self._changes.read().where(col("batch") > last_revision)
            changed_ids = materialize(new_changes.select("subscription_id").distinct())
            changes = materialize(
                self._changes.read_matching(changed_ids).drop("batch")
            )
            self._periods.restate(
                build_subscription_periods(changes), latest_batch_id, within=changed_ids
            )

    def result(self) -> DataFrame:
        return self._periods.read()
