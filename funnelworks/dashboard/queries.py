"""Entry points that run dashboard blocks, checks and daily refreshes on a folder of source tables.

Blocks cover the overall dashboard unless stated otherwise. ``store`` is the folder that a job
publishes to; it defaults to a new scratch folder in the cluster's shared storage.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelworks.dashboard import blocks, export, notes, quality, snapshots, trend
from funnelworks.dashboard.figures import Builders, combine_totals
from funnelworks.dashboard.layout import GUARDED_STAGES, METRIC_KEY
from funnelworks.dashboard.refresh import refresh
from funnelworks.dashboard.replay import replay_opens_guard
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.store import DashboardStore
from funnelworks.functions.times import timestamp_lit
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.frames import union_all
from funnelworks.plans.traffic import PAGE_MEASURES, STEP_MEASURES
from funnelworks.runtime import checkpoint, new_scratch_path
from funnelworks.sources.files import Folder
from funnelworks.sources.stored import StoredTable
from funnelworks.sources.tables import TableSource, Sources

# Daily refresh


def daily_refresh(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    **elsewhere: TableSource,
) -> DataFrame:
    """Rebuild, validate, merge and publish the overall dashboard, and return its metrics."""
    tables = Sources(spark, folder, **elsewhere)
    dashboard_store = DashboardStore(
        spark, store or new_scratch_path(spark, "dashboards"), history=tables
    )
    return refresh(tables, dashboard_store, launch).values().drop("segment")


def segment_refresh(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    **elsewhere: TableSource,
) -> DataFrame:
    """Refresh all segment dashboards in one run, each against its own latest snapshot."""
    tables = Sources(spark, folder, **elsewhere)
    dashboard_store = DashboardStore(
        spark, store or new_scratch_path(spark, "dashboards"), history=tables
    )
    return refresh(tables, dashboard_store, launch, Scope.SEGMENTS).values()


def daily_refresh_corrected(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Refresh every dashboard after applying the manual corrections entered since its last run.

    Returns each published value with its correction (``entered``) and whether the sanity guard
    retained the previous value (``held``).
    """
    tables = Sources(spark, folder)
    dashboard_store = DashboardStore(
        spark, store or new_scratch_path(spark, "dashboards"), history=tables
    )
    run = refresh(
        tables,
        dashboard_store,
        launch,
        Scope.EVERY,
        corrections=tables.metric_corrections,
    )
    join_keys = ["segment", *METRIC_KEY]
    corrections = run.read("corrections").withColumnRenamed("metric_value", "entered")
    key_exprs = "segment", "'funnel' AS block", "subject AS metric", "'new' AS side"
    held_stages = (
        run.read("notes")
        .where("kind = 'SANITY'")
        .selectExpr(*key_exprs, "true AS held")
    )
    return (
        run.values()
        .join(corrections, join_keys, "left")
        .join(held_stages, join_keys, "left")
        .fillna(False, ["held"])
    )


def pulled_traffic_refresh(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Run the daily refresh with traffic from event service responses instead of raw events.

    Returns the published metrics, plus daily form views and site visitors as block "trend".
    """
    tables = Sources(spark, folder)
    dashboard_store = DashboardStore(
        spark, store or new_scratch_path(spark, "dashboards"), history=tables
    )
    run = refresh(tables, dashboard_store, launch, Scope.PULLED)
    is_live = (col("side") == "new") & col("trend_date").between(
        launch.start, launch.today
    )
    live_trend = run.read("trend").where(is_live).withColumn("block", lit("trend"))
    trend_metrics = live_trend.unpivot(
        [*trend.TREND_KEY, "block"], list(PAGE_MEASURES), "metric", "metric_value"
    )
    published = union_all([run.values(), trend_metrics])
    return published.select("segment", *METRIC_KEY, "trend_date", "metric_value")


def quiet_run_history(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    minutes_later: Sequence[int] = (0, 365, 370),
) -> DataFrame:
    """Refresh every dashboard at each time offset and report what each run changed and stored."""
    tables = Sources(spark, folder)
    dashboard_store = DashboardStore(
        spark, store or new_scratch_path(spark, "dashboards")
    )
    dashboard_store.import_history(tables)
    columns = (
        "metrics_changed",
        "trend_changed",
        "data_changed",
        "refreshed_at",
        "versions",
    )
    reports = []
    for run_number, minutes in enumerate(minutes_later, start=1):
        shifted_launch = replace(
            launch, as_of=launch.as_of + timedelta(minutes=minutes)
        )
        heads = refresh(
            tables, dashboard_store, shifted_launch, Scope.EVERY
        ).refreshed()
        reports.append(
            heads.select(lit(run_number).alias("run_number"), "segment", *columns)
        )
    return union_all(reports)


# Dashboard blocks


def cohort_tree(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the trial cohort tree: fresh counts and outcomes with manually maintained baselines."""
    builders = _create_overall_builders(spark, folder, launch)
    counts = builders.tree()
    totals = _combine_with_last_values(builders, cohort=counts, outcomes=counts)
    return blocks.build_cohort_tree(totals).drop("segment", "fresh")


def full_funnel(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Build the 19 funnel stages from forms, events and databases, and log guard rejections."""
    builders = _create_overall_builders(spark, folder, launch)
    totals = _combine_with_last_values(
        builders,
        opens=builders.opens(),
        leads=builders.leads(),
        traffic=builders.traffic(STEP_MEASURES),
        funnel=builders.funnel(),
        outcomes=builders.outcomes(builders.members()),
    )
    funnel = checkpoint(blocks.build_full_funnel(totals))
    _store_notes(notes.build_sanity_notes(funnel), launch, store)
    return funnel.drop("segment", "fresh")


def step_completion(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Count the people who started and finished each of the four onboarding steps."""
    builders = _create_overall_builders(spark, folder, launch)
    totals = combine_totals(
        builders.dashboards,
        opens=builders.opens(),
        leads=builders.leads(),
        traffic=builders.traffic(STEP_MEASURES),
        funnel=builders.funnel(facts=[]),
    )
    return blocks.build_step_completion(totals).drop("segment")


def conversion_rates(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the flow's four headline conversion rates as percentages."""
    builders = _create_overall_builders(spark, folder, launch)
    totals = combine_totals(
        builders.dashboards,
        opens=builders.opens(),
        leads=builders.leads(),
        funnel=builders.funnel(["subscriptions", "meetings", "device_tokens"]),
    )
    return blocks.conversion_rates(totals).drop("segment")


def eligibility_breakdown(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Return the eligibility chart's six ordered categories and the total of completed forms."""
    builders = _create_overall_builders(spark, folder, launch)
    totals = combine_totals(builders.dashboards, leads=builders.leads())
    return blocks.build_eligibility_breakdown(totals).drop("segment")


def daily_trend(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Upsert nine fresh daily measures into the published trend and store it as a new version."""
    builders = _create_overall_builders(spark, folder, launch)
    return _store_trend(
        builders, builders.scope.own(builders.tables.published_trend), store
    ).drop("segment")


def segment_trend_upsert(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Upsert fresh series into every segment's trend, leaving the overall trend unchanged."""
    builders = _create_segment_builders(
        spark, folder, launch, "users", "published_trend"
    )
    return _store_trend(builders, builders.tables.published_trend, store)


def segment_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's campaign table, with zeros if the latest pull failed or is missing."""
    named_in = "users", "api_pulls", "published_metrics", "published_trend"
    return _create_segment_builders(
        spark, folder, DEFAULT_LAUNCH, *named_in
    ).campaigns()


def dashboard_json_export(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Export every trend and the overall campaign table as JSON to a new folder at ``store``."""
    builders = _create_overall_builders(spark, folder, DEFAULT_LAUNCH)
    trend_payloads = export.build_trend_payloads(builders.tables.published_trend)
    email_payloads = export.build_email_payloads(
        builders.campaigns(), builders.dashboards
    )
    output_path = store or new_scratch_path(spark, "export")
    export.write_payloads(trend_payloads.union(email_payloads), output_path)
    return export.read_payloads(spark, output_path)


# Data quality checks


def refresh_notes(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Store and return the quality log: failed pulls, rejected counts and mismatched totals."""
    return _build_quality_log(
        _create_overall_builders(spark, folder, launch), store
    ).drop("segment")


def segment_refresh_notes(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Build the quality log for every segment dashboard in a dry run that publishes no metrics."""
    builders = _create_segment_builders(
        spark, folder, launch, "users", "published_metrics", "published_trend"
    )
    return _build_quality_log(builders, store)


def segment_sanity_guard(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Check each segment's headline counts, keeping the published value on a zero or steep drop."""
    builders = _create_segment_builders(
        spark, folder, launch, "users", "published_metrics"
    )
    counts = add_up(
        [builders.dashboards, builders.funnel(["subscriptions", "meetings"])],
        ["segment"],
    )
    stage_columns = [stage for stage in GUARDED_STAGES if stage in counts.columns]
    return quality.apply_sanity_guard(
        counts.unpivot("segment", stage_columns, "stage", "fresh"),
        snapshots.get_published_stages(_load_snapshot(builders), "previous"),
    )


def opens_guard_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return what the guard would have published after each form opens pull, per dashboard."""
    return replay_opens_guard(Sources(spark, folder).api_pulls)


# Queries on published data: the folder's published tables, plus the runs in ``store`` if given


def last_snapshot(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the metric values from each dashboard's latest finished run."""
    return snapshots.get_latest_snapshot(
        _read_published_table(spark, folder, store, "metrics")
    )


def snapshot_changes(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Report whether each finished run changed any data or only updated the refresh timestamp."""
    if store:
        return snapshots.count_changes_per_run(
            _open_existing_store(spark, folder, store).metric_history()
        )
    return snapshots.count_changes_per_run(Sources(spark, folder).published_metrics)


def snapshot_key_check(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return any required keys that are missing or duplicated in a dashboard's latest snapshot."""
    return snapshots.check_required_keys(
        _read_published_table(spark, folder, store, "metrics")
    )


def snapshot_reconciliation(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Reconcile each dashboard's daily series with its published funnel totals."""
    totals = snapshots.get_published_stages(
        last_snapshot(spark, folder, store), "total"
    )
    return quality.reconcile_totals(
        _read_published_table(spark, folder, store, "trend"), totals, launch
    )


def dashboard_freshness(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Report each dashboard's freshness: its age, stale values and unfinished runs."""
    tables = (
        _read_published_table(spark, folder, store, table)
        for table in ("metrics", "trend")
    )
    return snapshots.compute_freshness(*tables, launch)


def trend_period_comparison(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Compare monthly totals of every trend measure between the new flow and the baseline."""
    return trend.compare_periods(
        _read_published_table(spark, folder, store, "trend"), launch
    )


def trend_anomalies(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
) -> DataFrame:
    """Detect drops and spikes in every dashboard's daily measures, such as tracking outages."""
    return trend.detect_anomalies(
        _read_published_table(spark, folder, store, "trend"), launch
    )


def _read_published_table(
    spark: SparkSession, folder: str, store: str | None, table: str
) -> DataFrame:
    if store:
        return _open_existing_store(spark, folder, store).current(table)
    return Sources(spark, folder).read(f"published_{table}")


def _open_existing_store(spark: SparkSession, folder: str, root: str) -> DashboardStore:
    """Open a store or raise if missing, so a mistyped path can't silently return only history."""
    if not Folder(spark, root).names():
        raise FileNotFoundError(f"there is no store of dashboards at {root}")
    return DashboardStore(spark, root, history=Sources(spark, folder))


def _create_overall_builders(
    spark: SparkSession, folder: str, launch: Launch
) -> Builders:
    return Builders(
        Sources(spark, folder), launch, Scope.OVERALL, Scope.OVERALL.dashboards(spark)
    )


def _create_segment_builders(
    spark: SparkSession, folder: str, launch: Launch, *named_in: str
) -> Builders:
    tables = Sources(spark, folder)
    dashboards = Scope.SEGMENTS.dashboards(spark, *map(tables.read, named_in))
    return Builders(tables, launch, Scope.SEGMENTS, dashboards)


def _load_snapshot(builders: Builders) -> DataFrame:
    return snapshots.get_latest_snapshot(
        builders.scope.own(builders.tables.published_metrics)
    )


def _combine_with_last_values(builders: Builders, **fresh: DataFrame) -> DataFrame:
    return blocks.with_last_values(
        combine_totals(builders.dashboards, **fresh), _load_snapshot(builders)
    )


def _merge_trend(
    builders: Builders, published: DataFrame, **fresh: DataFrame
) -> DataFrame:
    return trend.merge_fresh_series(
        published, fresh, builders.dashboards, builders.launch
    )


def _store_trend(
    builders: Builders, initial: DataFrame, store: str | None
) -> DataFrame:
    spark = builders.tables.spark
    table = StoredTable(spark, store or new_scratch_path(spark, "trend"))
    merged_trend = _merge_trend(
        builders,
        table.read() if table.version else initial,
        traffic=builders.traffic(PAGE_MEASURES),
        leads=builders.leads(),
        milestones=builders.milestones(),
    )
    table.replace(merged_trend.drop("changed"))
    return builders.scope.own(table.read())


def _build_quality_log(builders: Builders, store: str | None) -> DataFrame:
    leads = checkpoint(
        builders.leads().select("segment", "day", "completed", "eligible")
    )
    account_counts = builders.funnel(["subscriptions", "meetings", "prescriptions"])
    totals = _combine_with_last_values(
        builders, opens=builders.opens(), leads=leads, funnel=account_counts
    )
    funnel = checkpoint(blocks.build_full_funnel(totals))
    published = builders.scope.own(builders.tables.published_trend)
    merged_trend = _merge_trend(
        builders, published, leads=leads, milestones=builders.milestones()
    )
    note_dfs = [
        builders.pull_notes(),
        notes.build_sanity_notes(funnel),
        notes.build_invariant_notes(funnel, merged_trend, builders.launch),
    ]
    return (
        _store_notes(union_all(note_dfs), builders.launch, store)
        .read()
        .drop("refreshed_at")
    )


def _store_notes(notes_df: DataFrame, launch: Launch, store: str | None) -> StoredTable:
    notes_table = StoredTable(
        notes_df.sparkSession, store or new_scratch_path(notes_df.sparkSession, "notes")
    )
    notes_table.replace(
        notes_df.withColumn("refreshed_at", timestamp_lit(launch.as_of))
    )
    return notes_table
