"""Join one-time codes to their verifications as events arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, when

from funnelworks.functions.times import interval_lit, first_day_of, period_start
from funnelworks.operators.timelines import asof_join_next
from funnelworks.plans.traffic import STEP_EVENTS
from funnelworks.runtime import run_concurrently, materialize
from funnelworks.streaming.job import StreamJob

CODE_LIFETIME = timedelta(minutes=10)

# A code is bucketed by its own hour, a verification by every hour that could hold a matching code.
_VISITOR_BUCKET_KEY = ["visitor_id", "hour", "week"]


class CodeVerification(StreamJob):
    """Maintain one row per code, with the visitor's first verification before expiry, or null.

    Events can arrive out of order and arbitrarily late, which a watermarked stream-stream join
    cannot handle. Both event types are stored, and each batch recomputes the join only for the
    affected visitors and hours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._codes = self._table(
            "codes", partition="week", merge=_earliest_verification
        )
        self._verifications = self._table("verifications", partition="week")

    def prepare(self, events: DataFrame) -> DataFrame:
        name, ts = col("event_name"), col("ts")
        is_code = name == STEP_EVENTS["otp_sent"]
        earliest_sent_at = when(is_code, ts).otherwise(ts - interval_lit(CODE_LIFETIME))
        hours = array(period_start("hour", ts), period_start("hour", earliest_sent_at))
        return (
            events.where(
                name.isin(STEP_EVENTS["otp_sent"], STEP_EVENTS["otp_verified"])
            )
            .where("visitor_id IS NOT NULL AND ts IS NOT NULL")
            .withColumn("hour", explode(array_distinct(hours)))
            .withColumn("week", first_day_of("week", "hour"))
            .select(*_VISITOR_BUCKET_KEY, "event_id", "ts", is_code.alias("is_code"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        affected_keys = events.select(*_VISITOR_BUCKET_KEY).distinct()
        codes = events.where("is_code").selectExpr(
            *_VISITOR_BUCKET_KEY, "event_id", "ts AS sent_at"
        )
        new_verifications = events.where("NOT is_code").selectExpr(
            *_VISITOR_BUCKET_KEY, "ts AS verified_at"
        )
        verifications = new_verifications
        if self._codes.version:
            codes = codes.unionByName(
                self._codes.read_matching(affected_keys).drop("verified_at")
            )
        if self._verifications.version:
            verifications = new_verifications.unionByName(
                self._verifications.read_matching(affected_keys)
            )
        writes = {
            "codes": lambda: self._codes.add_batch(
                _join_verifications(codes, verifications), batch_id
            ),
            "verifications": lambda: self._verifications.add_batch(
                new_verifications.distinct(), batch_id
            ),
        }
        run_concurrently(self._spark, writes)

    def result(self) -> DataFrame:
        return self._codes.read().select(
            "event_id", "visitor_id", "sent_at", "verified_at"
        )


def _join_verifications(codes: DataFrame, verifications: DataFrame) -> DataFrame:
    joined = asof_join_next(
        codes,
        verifications,
        key="visitor_id",
        row_id="event_id",
        at="sent_at",
        moment="verified_at",
    )
    is_within_lifetime = col("verified_at") <= col("sent_at") + interval_lit(
        CODE_LIFETIME
    )
    return joined.withColumn(
        "verified_at", when(is_within_lifetime, col("verified_at"))
    )


def _earliest_verification(codes: DataFrame) -> DataFrame:
    earliest = F.min("verified_at").alias("verified_at")
    return codes.groupBy(*_VISITOR_BUCKET_KEY, "event_id", "sent_at").agg(earliest)
