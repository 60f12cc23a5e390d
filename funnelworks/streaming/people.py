"""Streaming jobs that maintain per-user state from meetings and subscriptions.

Each micro-batch is aggregated by email or account and stored for all users. The population filter
is applied only when results are finalized, so no batch reads the users table, and a user record may
arrive after its fact rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from funnelworks.functions.times import timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import earliest_per_key, latest_per_key
from funnelworks.operators.frames import union_all
from funnelworks.operators.series import count_by_day, first_timestamps_per_key
from funnelworks.plans.meetings import planned_times
from funnelworks.plans.population import filter_flow_population, since_launch
from funnelworks.plans.trials import lifecycle_bucket, get_latest_trials
from funnelworks.streaming.job import StreamJob
from funnelworks.streaming.revisions import KeyedTable


class FirstMeetingCounts(StreamJob):
    """Daily counts of first bookings and first consults.

    A late-arriving earlier meeting reassigns its user to the earlier day.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, users: DataFrame, launch: Launch
    ) -> None:
        super().__init__(spark, state_dir, launch)
        self._emails = filter_flow_population(users, launch).select("email").distinct()
        self._people = self._table(
            "people", merge=partial(earliest_per_key, key="email")
        )
        self._counts = self._table("counts")

    def prepare(self, meetings: DataFrame) -> DataFrame:
        return planned_times(meetings).selectExpr(
            "email", "booking_at AS bk", "consult_at AS md"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._people.add_batch(
            first_timestamps_per_key(batch_df, "email", self._launch.start), batch_id
        )

    def settle(self) -> None:
        attended_at = when(col("md") < timestamp_lit(self._launch.as_of), col("md"))
        first_meetings = (
            self._people.read()
            .join(self._emails, "email")
            .withColumn("md", attended_at)
        )
        daily_counts = count_by_day(first_meetings, ["bk", "md"])
        self._counts.replace(daily_counts.where(col("day") <= self._launch.today))

    def result(self) -> DataFrame:
        return self._counts.read()


class TrialMembers(StreamJob):
    """Trial members and their lifecycle buckets, built from the subscription and meeting streams.

    The state holds the latest trial per account, plus the first consult and last scheduled start
    per email. That is enough to derive a member's bucket at any time, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, users: DataFrame, launch: Launch
    ) -> None:
        super().__init__(spark, state_dir, launch)
        self._users = users
        self._trials = self._table("trials", merge=_get_latest_trials)
        self._meetings = self._table("meetings", merge=_aggregate_meeting_times)
        self._members = KeyedTable(spark, f"{state_dir}/members", ["email"])

    def prepare(self, subscriptions: DataFrame, meetings: DataFrame) -> DataFrame:
        trials = subscriptions.where(
            col("trial_end_at").isNotNull() & since_launch(self._launch)
        )
        scheduled = (
            planned_times(meetings).where("scheduled_at IS NOT NULL").drop("booking_at")
        )
        return union_all([trials.select(struct("*").alias("subscription")), scheduled])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        subscriptions = batch_df.where("subscription IS NOT NULL").select(
            "subscription.*"
        )
        self._trials.add_batch(_get_latest_trials(subscriptions), batch_id)
        self._meetings.add_batch(
            _aggregate_meeting_times(batch_df.where("subscription IS NULL")), batch_id
        )

    def settle(self) -> None:
        as_of = timestamp_lit(self._launch.as_of)
        flags = {
            "attended": col("consult_at") < as_of,
            "upcoming": col("scheduled_at") >= as_of,
        }
        members = (
            get_latest_trials(self._users, self._trials.read(), self._launch)
            .join(self._meetings.read(), "email", "left")
            .withColumns(flags)
            .select("email", "subscription_id", lifecycle_bucket().alias("bucket"))
        )
        self._members.restate(members, self._members.revision + 1)

    def result(self) -> DataFrame:
        return self._members.read()


def _get_latest_trials(trials: DataFrame) -> DataFrame:
    return latest_per_key(trials, ["user_id"], ["created_at", "id"])


def _aggregate_meeting_times(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy("email").agg(
        F.min("consult_at").alias("consult_at"),
        F.max("scheduled_at").alias("scheduled_at"),
    )
