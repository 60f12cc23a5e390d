"""Daily refresh: build metrics, sanity-check them, merge into the last run, validate and publish."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from funnelworks.dashboard import blocks, export, notes, quality, snapshots
from funnelworks.dashboard.corrections import get_pending_corrections
from funnelworks.dashboard.feeds import filter_event_pulls
from funnelworks.dashboard.figures import Builders, build_in_isolation, combine_totals
from funnelworks.dashboard.layout import BLOCK_MARKERS, METRIC_KEY
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.store import DATA_TABLES, DashboardStore, Run, with_stamps
from funnelworks.dashboard.trend import merge_fresh_series
from funnelworks.functions.times import timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.frames import union_all
from funnelworks.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    once,
    temporary_intermediates,
)
from funnelworks.sources.tables import Sources

logger = logging.getLogger(__name__)

_MAX_REPORTED_PROBLEMS = 5

Tables = Mapping[str, DataFrame]


class IncompleteRunError(RuntimeError):
    """A run was not published because a required key was missing or duplicated."""


@dataclass(frozen=True)
class _RefreshPlan:
    """The deferred outputs of a run.

    The ``merges`` callables produce the data tables and can run concurrently. ``notes`` builds the
    quality log from the merged trend.
    """

    dashboards: DataFrame
    merges: Mapping[str, Callable[[], DataFrame]]
    notes: Callable[[DataFrame], DataFrame]
    corrections: DataFrame | None
    failed_builders: tuple[str, ...]


def refresh(
    tables: Sources,
    store: DashboardStore,
    launch: Launch,
    scope: Scope = Scope.OVERALL,
    *,
    stand_ins: Mapping[str, Callable[[], DataFrame]] | None = None,
    corrections: DataFrame | None = None,
) -> Run:
    """Refresh all dashboards in a scope and return the published run.

    Metrics that depend on an unreadable source keep their previous values, and the failure is
    recorded in the quality log. Everything is recomputed from the launch date, so late-arriving
    data restates past days. A dashboard with unchanged data only gets a new refresh timestamp.

    Args:
        stand_ins: Overrides for individual builders, keyed by builder name.
        corrections: Manual corrections. Pending ones are treated as if the last run had
            published them. Use them to update a baseline or to make the sanity guard accept a
            genuine steep drop.

    Raises:
        IncompleteRunError: If the new run fails required key validation.
        FileExistsError: If another run was published concurrently.
    """
    tables = tables.verified()
    run = store.begin(scope)
    previous = {table: store.current(table, scope) for table in DATA_TABLES}
    with temporary_intermediates(tables.spark):
        dashboards = _find_dashboards(tables, store, scope)
        if scope is Scope.PULLED:
            previous = {
                name: previous[name].join(dashboards, "segment", "left_semi")
                for name in previous
            }
        builders = Builders(tables, launch, scope, dashboards, stand_ins or {})
        run = _write_run(
            _plan_refresh(builders, previous, corrections), previous, store, run, launch
        )
    store.commit(run)
    logger.info("published run %d as %s", run.run_id, run.name)
    return run


def _find_dashboards(tables: Sources, store: DashboardStore, scope: Scope) -> DataFrame:
    """Find the dashboards in scope, falling back to known ones if the source table is unavailable.

    The failure is reported by the builders that read that table.
    """
    spark = tables.spark
    if scope is Scope.OVERALL:
        return scope.dashboards(spark)

    def read_source_dashboards() -> DataFrame:
        source = (
            filter_event_pulls(tables.api_pulls)
            if scope is Scope.PULLED
            else tables.users
        )
        return scope.dashboards(spark, source)

    results, errors = build_in_isolation(spark, {"dashboards": read_source_dashboards})
    if scope is not Scope.PULLED:
        return checkpoint(
            scope.dashboards(spark, store.segments(scope), *results.values())
        )
    if results:
        return results["dashboards"]
    if previous_run := next((run for run in store.runs() if run.scope is scope), None):
        return previous_run.refreshed().select("segment")
    raise OSError(
        f"no dashboards with pulled traffic are known: {errors['dashboards']}"
    )


def _plan_refresh(
    builders: Builders, previous: Tables, corrections: DataFrame | None
) -> _RefreshPlan:
    """Compute fresh metrics and plan their merge into the previous run's tables."""
    spark = builders.tables.spark
    dashboards = builders.dashboards
    launch = builders.launch
    snapshot = snapshots.get_latest_snapshot(previous["metrics"])
    if corrections is not None:
        pending = get_pending_corrections(
            corrections, previous["metrics"], builders.launch
        )
        corrections = checkpoint(pending.join(dashboards, "segment", "left_semi"))
        snapshot = snapshots.upsert_metrics(
            snapshot, corrections.withColumn("kept", lit(False))
        )
    read_tasks = {
        "fresh": partial(build_in_isolation, spark, builders.everything()),
        "snapshot": partial(checkpoint, snapshot),
    }
    (fresh, errors), snapshot = run_concurrently(spark, read_tasks).values()

    @once
    def get_totals() -> DataFrame:
        return checkpoint(
            blocks.with_last_values(combine_totals(dashboards, **fresh), snapshot)
        )

    @once
    def get_funnel() -> DataFrame:
        return blocks.build_full_funnel(get_totals())

    def merge_metrics() -> DataFrame:
        values = snapshots.upsert_metrics(
            snapshot, blocks.build_metric_updates(get_totals(), get_funnel())
        )
        return union_all([values.drop("published"), _build_block_markers(dashboards)])

    def merge_campaigns() -> DataFrame:
        if "campaigns" not in fresh:
            return previous["campaigns"]
        return quality.keep_last_good_campaigns(
            fresh["campaigns"], previous["campaigns"]
        )

    def build_notes(trend: DataFrame) -> DataFrame:
        note_dfs = [
            notes.build_sanity_notes(get_funnel()),
            notes.build_invariant_notes(get_funnel(), trend, launch),
        ]
        note_dfs += [df for name, df in fresh.items() if name.endswith("_notes")]
        if errors:
            note_dfs.append(notes.build_failed_builder_notes(dashboards, errors))
        return union_all(note_dfs)

    merges = {
        "metrics": merge_metrics,
        "trend": partial(
            merge_fresh_series, previous["trend"], fresh, dashboards, launch
        ),
        "campaigns": merge_campaigns,
    }
    return _RefreshPlan(dashboards, merges, build_notes, corrections, tuple(errors))


def _write_run(
    plan: _RefreshPlan,
    previous: Tables,
    store: DashboardStore,
    run: Run,
    launch: Launch,
) -> Run:
    """Materialize the merged tables once, validate and diff them, and write changed dashboards."""
    # In a store's first run every dashboard is new, so the merged tables are written directly.
    is_first_run = run.version == 1

    def merge_table(table: str) -> DataFrame:
        df = plan.merges[table]()
        return (store.write(run, table, df) if is_first_run else materialize(df)).drop(
            "data_run"
        )

    merged = run_concurrently(
        run.spark, {table: partial(merge_table, table) for table in plan.merges}
    )
    run_columns = {
        "run_id": lit(run.run_id).cast("bigint"),
        "refreshed_at": timestamp_lit(launch.as_of),
    }
    completion_markers = plan.dashboards.withColumns(run_columns)
    heads = _build_heads(merged, previous["campaigns"], store.heads(), run).withColumns(
        run_columns
    )

    changed, dashboards, data_runs = {}, plan.dashboards, [run.name]
    if not is_first_run:
        out_of_scope_heads = store.heads().join(plan.dashboards, "segment", "left_anti")
        heads = materialize(heads.unionByName(out_of_scope_heads))
        data_runs = sorted(
            name for (name,) in heads.select("data_run").distinct().collect()
        )
        dashboards = heads.where(col("data_run") == run.name).select("segment")
        changed = {
            name: merged[name].join(dashboards, "segment", "left_semi")
            for name in merged
        }

    tables = {**changed, "heads": heads, "corrections": plan.corrections}
    final_tasks = {
        **{
            name: partial(store.write, run, name, df)
            for name, df in tables.items()
            if df is not None
        },
        "notes": lambda: store.write(run, "notes", plan.notes(merged["trend"])),
        "keys": lambda: _validate_required_keys(
            with_stamps(merged["metrics"].withColumns(run_columns), completion_markers)
        ),
        "export": lambda: _export_payloads(
            merged | changed, dashboards, run.export_folder
        ),
    }
    run_concurrently(run.spark, final_tasks)
    return replace(
        run, data_runs=tuple(data_runs), failed_builders=plan.failed_builders
    )


def _build_heads(
    merged: Tables, previous_campaigns: DataFrame, previous_heads: DataFrame, run: Run
) -> DataFrame:
    """Summarize the run's changes per dashboard. A dashboard not yet stored counts as changed."""
    kept_key = when(col("kept"), struct(*METRIC_KEY)).alias("kept_key")
    change_dfs = [
        merged["metrics"].select("segment", col("changed").alias("metric"), kept_key),
        merged["trend"].where("changed").selectExpr("segment", "true AS day"),
        snapshots.find_changed_rows(previous_campaigns, merged["campaigns"]).select(
            "segment", "gained"
        ),
    ]
    changes = (
        union_all(change_dfs)
        .groupBy("segment")
        .agg(
            count_if("metric").alias("metrics_changed"),
            count_if("day").alias("trend_changed"),
            count("gained").alias("campaigns_changed"),
            collect_list("kept_key").alias("kept_keys"),
        )
    )
    has_diff = expr("metrics_changed + trend_changed + campaigns_changed > 0")
    has_changed = has_diff | isnull("versions")
    version_columns = {
        "data_changed": has_changed,
        "data_run": when(has_changed, run.name).otherwise(col("data_run")),
        "versions": zeroifnull("versions") + has_changed.cast("bigint"),
    }
    joined = changes.join(
        previous_heads.select("segment", "data_run", "versions"), "segment", "left"
    )
    return joined.withColumns(version_columns).drop("campaigns_changed")


def _build_block_markers(dashboards: DataFrame) -> DataFrame:
    markers = dashboards.withColumn("metric", explode(lit(list(BLOCK_MARKERS))))
    return markers.selectExpr(
        "*", "'marker' AS block", "'new' AS side", "false AS kept", "false AS changed"
    )


def _validate_required_keys(metrics: DataFrame) -> None:
    if problems := snapshots.check_required_keys(metrics).take(_MAX_REPORTED_PROBLEMS):
        messages = (
            f"{p.segment} has {p.block}/{p.metric} {p.found} times" for p in problems
        )
        raise IncompleteRunError(f"nothing was published: {'; '.join(messages)}")


def _export_payloads(tables: Tables, dashboards: DataFrame, folder: str) -> None:
    payloads = [
        export.build_metric_payloads(tables["metrics"]),
        export.build_trend_payloads(tables["trend"]),
        export.build_email_payloads(tables["campaigns"], dashboards),
    ]
    export.write_payloads(union_all(payloads), folder)
