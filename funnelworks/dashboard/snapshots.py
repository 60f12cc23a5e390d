"""Read and compare published runs.

A segment's run is finished only if it has a completion marker (the ``STAMP`` row).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, expr, lit, struct

from funnelworks.dashboard.layout import METRIC_KEY, REQUIRED_KEYS, STAMP
from funnelworks.functions.numbers import finite_or_null
from funnelworks.functions.times import HOUR, elapsed, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts, latest_per_key
from funnelworks.operators.frames import explode_records, union_all
from funnelworks.operators.joins import salted_join
from funnelworks.operators.timelines import NearestValue, with_window_measures

_RUN_KEY = ["segment", "run_id"]
_IS_STAMP = f"block = 'marker' AND metric = '{STAMP}'"


def get_latest_finished_runs(metrics: DataFrame) -> DataFrame:
    """Return each segment's highest finished ``run_id`` with its latest ``refreshed_at``."""
    completion_markers = metrics.where(_IS_STAMP).select(*_RUN_KEY, "refreshed_at")
    return latest_per_key(completion_markers, ["segment"], ["run_id", "refreshed_at"])


def get_latest_snapshot(metrics: DataFrame) -> DataFrame:
    """Return the values of each segment's latest finished run, without backfilling missing keys."""
    latest_metrics = metrics.drop("refreshed_at").join(
        get_latest_finished_runs(metrics), _RUN_KEY
    )
    values = _deduplicate_by_max_value(latest_metrics, [*_RUN_KEY, "refreshed_at"])
    return values.select(
        "segment", *METRIC_KEY, "run_id", "metric_value", "refreshed_at"
    )


def get_published_stages(snapshot: DataFrame, value_column: str) -> DataFrame:
    """Return a snapshot's live funnel as ``segment``, ``stage`` and the given value column."""
    funnel = snapshot.where("block = 'funnel' AND side = 'new'")
    return funnel.selectExpr(
        "segment", "metric AS stage", f"metric_value AS {value_column}"
    )


def upsert_metrics(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert metrics into a snapshot. Keys with a missing or null update keep their value.

    ``changed`` flags keys that are new or differ from their ``published`` value. Further upserts
    into the result still compare against the original snapshot.
    """
    join_keys = ["segment", *METRIC_KEY]
    published_expr = (
        "published" if "published" in snapshot.columns else "struct(metric_value)"
    )
    existing = snapshot.selectExpr(
        *join_keys, "metric_value AS previous", f"{published_expr} AS published"
    )
    merged = updates.join(existing, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(metric_value, previous) AS metric_value",
        "coalesce(kept, false) AS kept",
        "published",
    )
    return merged.withColumn(
        "changed", expr("NOT (struct(metric_value) <=> published)")
    )


def count_changes_per_run(metrics: DataFrame) -> DataFrame:
    """Count the keys each finished run added, removed and changed relative to the previous one."""
    adjacent_run_ids = {
        "previous_run_id": NearestValue("run_id", after=False),
        "next_run_id": NearestValue("run_id", after=True),
    }
    completion_markers = metrics.where(_IS_STAMP).select(*_RUN_KEY)
    runs = with_window_measures(
        completion_markers, ["segment"], ["run_id"], adjacent_run_ids
    )

    # Each value is compared with both adjacent runs. The struct distinguishes null from missing.
    value_struct = struct("metric_value")
    comparison_records = [
        {"run_id": col("run_id"), "now": value_struct, "before": None},
        {"run_id": col("next_run_id"), "now": None, "before": value_struct},
    ]
    values = _deduplicate_by_max_value(metrics, _RUN_KEY).join(runs, _RUN_KEY)
    comparisons = (
        explode_records(values, ["segment", *METRIC_KEY], comparison_records)
        .where("run_id IS NOT NULL")
        .groupBy(*_RUN_KEY, *METRIC_KEY)
        .agg(
            expr("count(before) = 0 AS added"),
            expr("count(now) = 0 AS removed"),
            expr("max(now.metric_value) <=> max(before.metric_value) AS same"),
        )
    )
    change_types = {
        "added": "added",
        "removed": "removed",
        "changed": "NOT (added OR removed OR same)",
    }
    counts = runs.drop("next_run_id").join(
        conditional_counts(comparisons, change_types, _RUN_KEY), _RUN_KEY, "left"
    )
    any_change = expr("added + removed + changed > 0")
    return counts.fillna(0, list(change_types)).withColumn("data_changed", any_change)


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between two versions of a table."""
    versions = [
        before.selectExpr(*after.columns, "-1 AS gained"),
        after.selectExpr(*after.columns, "1 AS gained"),
    ]
    return add_up(versions, after.columns).where("gained <> 0")


def check_required_keys(metrics: DataFrame) -> DataFrame:
    """Return required keys that are missing or duplicated in each segment's latest finished run."""
    latest_run_id = expr(f"max(run_id) FILTER (WHERE {_IS_STAMP}) AS run_id")
    blocks = (
        {"block": block, "metric": list(names)}
        for block, names in REQUIRED_KEYS.items()
    )
    latest_runs = metrics.groupBy("segment").agg(latest_run_id)
    required = explode_records(latest_runs, _RUN_KEY, blocks).withColumn(
        "metric", explode("metric")
    )
    live_metrics = metrics.where(
        (col("side") == "new") & col("block").isin(*REQUIRED_KEYS)
    )
    counts = (
        live_metrics.join(latest_runs, _RUN_KEY, "left_semi")
        .groupBy(*required.columns)
        .count()
    )
    return (
        required.join(counts, required.columns, "left")
        .selectExpr(
            "segment",
            "block",
            "metric",
            "coalesce(count, 0) AS found",
            "1L AS expected",
        )
        .where("found <> expected")
    )


def compute_freshness(
    metrics: DataFrame, trend: DataFrame, launch: Launch
) -> DataFrame:
    """Compute each dashboard's age and the number of unfinished runs since its last finished one.

    A run updates the refresh timestamp even when its sources are down, so ``kept_values`` counts
    the values the latest run could not refresh. It is null if the metrics do not record this.
    """
    is_stale = col("kept") if "kept" in metrics.columns else lit(None)
    runs = metrics.groupBy(*_RUN_KEY).agg(
        F.sum(is_stale.cast("bigint")).alias("kept_values")
    )
    latest_runs = get_latest_finished_runs(metrics).withColumnRenamed(
        "run_id", "last_run_id"
    )
    is_unfinished = (
        "run_id IS NOT NULL AND (last_run_id IS NULL OR run_id > last_run_id)"
    )
    trend_dates = trend.where("side = 'new'").select("segment", "trend_date")
    return (
        union_all([salted_join(runs, latest_runs, ["segment"], "left"), trend_dates])
        .groupBy("segment")
        .agg(
            F.max("last_run_id").alias("last_run_id"),
            F.max("refreshed_at").alias("refreshed_at"),
            elapsed(F.max("refreshed_at"), timestamp_lit(launch.as_of), HOUR).alias(
                "hours_old"
            ),
            count_if(expr(is_unfinished)).alias("stopped_runs_since"),
            datediff(lit(launch.today), F.max("trend_date")).alias("trend_days_behind"),
            expr("max(kept_values) FILTER (WHERE run_id = last_run_id) AS kept_values"),
        )
    )


def _deduplicate_by_max_value(metrics: DataFrame, group_keys: list[str]) -> DataFrame:
    """Keep the largest finite value per metric key, since manual edits can create duplicates."""
    grouped = metrics.where("block <> 'marker'").groupBy(*group_keys, *METRIC_KEY)
    return grouped.agg(F.max(finite_or_null("metric_value")).alias("metric_value"))
