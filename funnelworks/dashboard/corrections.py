"""Manual corrections to dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelworks.dashboard.layout import METRIC_KEY
from funnelworks.dashboard.snapshots import get_latest_finished_runs
from funnelworks.functions.numbers import finite_or_null
from funnelworks.functions.times import timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import latest_per_key

_CORRECTION_KEY = ["segment", *METRIC_KEY]


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Undated entries, from CSV with the header segment,block,metric,side,metric_value.

    A malformed row is an error.
    """
    schema = (
        "segment string, block string, metric string, side string, metric_value double"
    )
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def get_pending_corrections(
    corrections: DataFrame, metrics: DataFrame, launch: Launch
) -> DataFrame:
    """Return the corrections to apply to the published ``metrics``, one per dashboard and key.

    Corrections for markers or without a finite value are ignored. If ``entered_at`` is present, the
    latest correction per key before ``as_of`` is used, unless it predates the dashboard's last
    completed refresh, so none is applied twice. Undated corrections always apply and are
    deduplicated by taking the maximum value.
    """
    valid_df = corrections.withColumn(
        "metric_value", finite_or_null("metric_value")
    ).where("block <> 'marker'")
    valid_df = valid_df.dropna(subset=[*_CORRECTION_KEY, "metric_value"])
    if "entered_at" not in corrections.columns:
        return latest_per_key(valid_df, _CORRECTION_KEY, ["metric_value"])
    before_cutoff_df = valid_df.where(col("entered_at") < timestamp_lit(launch.as_of))
    return (
        latest_per_key(
            before_cutoff_df, _CORRECTION_KEY, ["entered_at", "correction_id"]
        )
        .join(get_latest_finished_runs(metrics), "segment", "left")
        .where("refreshed_at IS NULL OR entered_at >= refreshed_at")
        .select(*_CORRECTION_KEY, "metric_value")
    )
