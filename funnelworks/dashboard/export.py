"""Export blocks as compact, ordered JSON arrays for embedding in dashboard pages.

Each payload contains one block of one dashboard, so its size is bounded by the number of days,
campaigns or metrics rather than by the input data volume.
"""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    lit,
    rtrim,
    sort_array,
    struct,
    to_json,
    when,
)

from funnelworks.operators.frames import union_all
from funnelworks.sources.files import STRICT_READ_OPTIONS

# The per-side measure order and abbreviated campaign field names that the page expects.
SIDE_JSON_FIELDS = ("op", "ld", "el", "ac", "acr", "tr", "bk", "md", "rx", "web")
CAMPAIGN_JSON_FIELDS = {
    "id": "campaign_id",
    "n": "campaign_name",
    "d": "description",
    "sent": "sent",
    "dl": "delivered",
    "o": "opened",
    "c": "clicked",
    "cv": "converted",
    "u": "unsubscribed",
}

# Hash segments into a fixed number of shards; a partition each would mean millions of small files.
NUM_SHARDS = 16


def build_trend_payloads(trend: DataFrame) -> DataFrame:
    """Build each dashboard's date-ordered trend payload. A missing old or new side is null."""

    def build_side_struct(side: str) -> Column:
        agg_exprs = (
            f"max(IF(side = '{side}', {m}, NULL)) AS {m}" for m in SIDE_JSON_FIELDS
        )
        return when(bool_or(col("side") == side), struct(*map(expr, agg_exprs)))

    grouped_by_day = trend.repartition("segment").groupBy(
        "segment", col("trend_date").alias("place")
    )
    entries = grouped_by_day.agg(
        build_side_struct("old").alias("o"), build_side_struct("new").alias("n")
    ).selectExpr(
        "segment",
        "'trend' AS block",
        "place",
        "struct(string(place) AS d, o, n) AS entry",
    )
    return _collect_json_arrays(entries)


def build_email_payloads(report: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Build each dashboard's array of campaigns in journey order, empty if none are configured."""
    json_fields = (
        col(column).alias(name) for name, column in CAMPAIGN_JSON_FIELDS.items()
    )
    sort_key = struct("journey_position", "campaign_id")
    entries = report.select(
        "segment", sort_key.alias("place"), struct(*json_fields).alias("entry")
    )
    return _collect_json_arrays(
        union_all([entries, dashboards]).withColumn("block", lit("email"))
    )


def build_metric_payloads(metrics: DataFrame) -> DataFrame:
    """Build one payload per dashboard and metric block, with values sorted by metric and side."""
    entries = metrics.where("block <> 'marker'").selectExpr(
        "segment",
        "block",
        "struct(metric, side) AS place",
        "struct(metric, side, metric_value AS value) AS entry",
    )
    return _collect_json_arrays(entries)


def write_payloads(
    payloads: DataFrame, export_dir: str, num_shards: int = NUM_SHARDS
) -> None:
    """Write UTF-8 JSON Lines to a new directory, one object per (segment, block) in sorted order.

    The output is partitioned by ``shard``, the CRC-32 of the segment name modulo ``num_shards``.
    """
    json_prefix = rtrim(_to_json(struct("segment", "block", "entries")), lit("}"))
    line = concat(json_prefix, lit(',"payload":'), "payload", lit("}")).alias("line")
    sharded_df = payloads.withColumn("shard", crc32("segment") % num_shards)
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "segment", "block"
    )
    sorted_df.select("shard", line).write.partitionBy("shard").text(export_dir)


def read_payloads(
    spark: SparkSession,
    export_dir: str,
    segment: str | None = None,
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Read exported payloads verbatim. Filtering by ``segment`` scans only that segment's shard."""
    schema = (
        "segment string, block string, entries bigint, payload string, shard bigint"
    )
    payloads = (
        spark.read.schema(schema)
        .options(**STRICT_READ_OPTIONS)
        .json(export_dir, mode="FAILFAST")
    )
    if segment is not None:
        shard = zlib.crc32(segment.encode()) % num_shards
        payloads = payloads.where((col("shard") == shard) & (col("segment") == segment))
    return payloads.drop("shard")


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})


def _collect_json_arrays(entries: DataFrame) -> DataFrame:
    """Collect ``entry`` structs into one JSON array per segment and block, sorted by ``place``."""
    keyed_entry = when(col("entry").isNotNull(), struct("place", "entry"))
    sorted_entries = sort_array(collect_list(keyed_entry))["entry"]
    grouped_by_block = entries.groupBy("segment", "block")
    return grouped_by_block.agg(
        count("entry").alias("entries"), _to_json(sorted_entries).alias("payload")
    )
