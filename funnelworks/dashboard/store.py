"""Storage for published runs. Commits are atomic: readers see all of a run's tables or none.

A run stores data only for the dashboards it changed. Its ``heads`` table has one row per dashboard
refreshed by any run so far, with the latest refresh metadata and the run that holds the data.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, struct
from pyspark.sql.types import StructType

from funnelworks.dashboard.layout import METRIC_KEY, STAMP
from funnelworks.dashboard.notes import NOTE_SCHEMA
from funnelworks.dashboard.scope import Scope
from funnelworks.operators.frames import empty_df, union_all
from funnelworks.runtime import run_concurrently
from funnelworks.sources.files import STRICT_READ_OPTIONS, CommitLog, Folder
from funnelworks.sources.pulls import CAMPAIGN_TOTALS
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.stored import StoredTable
from funnelworks.sources.tables import Sources

DATA_TABLES = ("metrics", "trend", "campaigns")
RUN_TABLES = (*DATA_TABLES, "notes", "corrections", "stamps")

_INHERITED_TABLES = ("metrics", "trend")
_METRIC_VALUE_SCHEMA = (
    "segment string, block string, metric string, side string, metric_value double"
)
_STAMP_SCHEMA = (
    "run_id bigint, segment string, refreshed_at timestamp_ntz, data_changed boolean"
)
_CAMPAIGN_TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in CAMPAIGN_TOTALS)
_STORED_SCHEMAS = {
    "metrics": f"{_METRIC_VALUE_SCHEMA}, kept boolean, changed boolean, data_run string",
    "trend": f"{SCHEMAS['published_trend']}, changed boolean, data_run string",
    "campaigns": f"segment string, {SCHEMAS['campaigns']}, {_CAMPAIGN_TOTALS_SCHEMA}, ok boolean, data_run string",
    "notes": NOTE_SCHEMA,
    "corrections": _METRIC_VALUE_SCHEMA,
    "heads": f"""{_STAMP_SCHEMA}, metrics_changed bigint, trend_changed bigint, versions bigint,
        data_run string, kept_keys array<struct<block: string, metric: string, side: string>>""",
}


@dataclass(frozen=True)
class Run:
    """The output directory of one run attempt, visible to readers only once committed.

    ``data_runs`` lists the runs that its heads reference.
    """

    spark: SparkSession
    root: str
    name: str
    scope: Scope
    run_id: int
    version: int
    data_runs: tuple[str, ...] = ()
    failed_builders: tuple[str, ...] = ()

    @property
    def export_folder(self) -> str:
        """Directory of the JSON block exports for the dashboards this run changed."""
        return self.path("export")

    def path(self, table: str) -> str:
        """Return the directory of one of this run's tables."""
        return _path(self.root, self.name, table)

    def heads(self) -> DataFrame:
        """Return every dashboard's head as of this run, including those it did not refresh."""
        return _read(self.spark, self.root, "heads", [self.name])

    def refreshed(self) -> DataFrame:
        """Return the heads of the dashboards this run refreshed, with their change counts."""
        return self.heads().where(col("run_id") == self.run_id)

    def read(self, table: str) -> DataFrame:
        """Read one of :data:`RUN_TABLES` for all of this run's dashboards, changed or not."""
        if table in DATA_TABLES:
            return _resolve_heads(
                self.refreshed(), _read(self.spark, self.root, table, self.data_runs)
            )
        if table == "stamps":
            return self.refreshed().select(*StructType.fromDDL(_STAMP_SCHEMA).names)
        has_data = (
            table != "corrections" or Folder(self.spark, self.path(table)).has_data()
        )
        return _read(self.spark, self.root, table, [self.name] if has_data else [])

    def values(self) -> DataFrame:
        """Return the metric values this run published, excluding marker rows."""
        metrics = self.read("metrics").where("block <> 'marker'")
        return metrics.select("segment", *METRIC_KEY, "metric_value")

    def data_changed(self) -> bool:
        """Return whether this run changed any dashboard's data, not just its refresh metadata."""
        return self.name in self.data_runs


class DashboardStore:
    """Published runs under one root directory, building on previously published tables.

    Historical tables come from the store's imported copies if present, otherwise from ``history``,
    which is read-only. With neither, the first run starts from empty tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: Sources | None = None
    ) -> None:
        self._spark = spark
        self._root = str(root)
        self._history = history
        self._log = CommitLog(spark, root)

    def import_history(self, history: Sources) -> None:
        """Copy any historical tables not yet imported, making the store self-contained."""
        copy_tasks = {
            table: partial(
                self._copy_of(table).replace, history.read(f"published_{table}")
            )
            for table in _INHERITED_TABLES
            if not self._copy_of(table).version
        }
        run_concurrently(self._spark, copy_tasks)

    def runs(self) -> Iterator[Run]:
        """Yield committed runs, newest first."""
        for entry in self._log.newest_first():
            tuple_fields = {
                name: tuple(entry[name]) for name in ("data_runs", "failed_builders")
            }
            yield Run(
                self._spark,
                self._root,
                **entry | tuple_fields | {"scope": Scope(entry["scope"])},
            )

    def heads(self) -> DataFrame:
        """Return the latest head of every dashboard refreshed by a committed run."""
        latest_run = next(self.runs(), None)
        return (
            latest_run.heads()
            if latest_run
            else empty_df(self._spark, _STORED_SCHEMAS["heads"])
        )

    def segments(self, scope: Scope) -> DataFrame:
        """Return each ``segment`` in the :meth:`current` metrics and trend, not deduplicated."""
        inherited = (
            ()
            if self._has_taken_over(scope)
            else map(self._inherited, _INHERITED_TABLES)
        )
        return scope.own(
            union_all(df.select("segment") for df in (self.heads(), *inherited))
        )

    def current(self, table: str, scope: Scope = Scope.EVERY) -> DataFrame:
        """Return the current snapshot of one of :data:`RUN_TABLES`. Metrics include marker rows."""
        if not (latest_run := next(self.runs(), None)):
            return scope.own(self._inherited(table))
        heads = scope.own(latest_run.heads())
        if table not in DATA_TABLES:
            head_run_ids = {
                run_id for (run_id,) in heads.select("run_id").distinct().collect()
            }
            run_dfs = (
                run.read(table).join(
                    heads.where(heads.run_id == run.run_id), "segment", "semi"
                )
                for run in self.runs()
                if run.run_id in head_run_ids or run == latest_run
            )
            return union_all(run_dfs)
        dfs = [
            _resolve_heads(
                heads, _read(self._spark, self._root, table, latest_run.data_runs)
            )
        ]
        if table == "metrics":
            dfs = [with_stamps(*dfs, heads)]
        if table in _INHERITED_TABLES and not self._has_taken_over(scope):
            dfs.append(
                scope.own(self._inherited(table)).join(heads, "segment", "left_anti")
            )
        return union_all(dfs)

    def metric_history(self) -> DataFrame:
        """Return the union of the historical metrics and those of all committed runs."""
        run_names = [run.name for run in self.runs()]
        heads = _read(self._spark, self._root, "heads", run_names).dropDuplicates(
            ["segment", "run_id"]
        )
        metrics = _resolve_heads(
            heads, _read(self._spark, self._root, "metrics", run_names)
        )
        return union_all([with_stamps(metrics, heads), self._inherited("metrics")])

    def export_folder(self, segment: str) -> str | None:
        """Return a dashboard's current export directory, or None if no run has published it."""
        head = self.heads().where(col("segment") == segment).first()
        return head and _path(self._root, head.data_run, "export")

    def begin(self, scope: Scope) -> Run:
        """Start a run attempt in a unique directory, isolated from earlier attempts' output."""
        if latest_run := next(self.runs(), None):
            run_id = latest_run.run_id + 1
            version = latest_run.version + 1
        else:
            max_inherited_run_id = (
                self._inherited("metrics").agg(F.max("run_id")).first()[0]
            )
            run_id = (max_inherited_run_id or 0) + 1
            version = 1
        return Run(
            self._spark,
            self._root,
            f"{run_id}-{uuid.uuid4().hex}",
            scope,
            run_id,
            version,
        )

    def write(self, run: Run, table: str, df: DataFrame) -> DataFrame:
        """Write one table of a run attempt and return a DataFrame over the written files."""
        if table in DATA_TABLES:
            df = df.withColumn("data_run", lit(run.name))
        df.select(*StructType.fromDDL(_STORED_SCHEMAS[table]).names).write.parquet(
            run.path(table)
        )
        return _read(self._spark, self._root, table, [run.name])

    def commit(self, run: Run) -> None:
        """Make a run attempt visible. Fails if another run has committed since it began."""
        self._log.commit(
            run.version,
            name=run.name,
            scope=run.scope.value,
            run_id=run.run_id,
            data_runs=run.data_runs,
            failed_builders=run.failed_builders,
        )

    def _has_taken_over(self, scope: Scope) -> bool:
        """Return whether runs have refreshed every dashboard in scope, so none is inherited."""
        subscopes = (Scope.OVERALL, Scope.SEGMENTS)
        required_scopes = [scope] if scope in subscopes else subscopes
        return all(
            any(run.scope in (required, Scope.EVERY) for run in self.runs())
            for required in required_scopes
        )

    def _copy_of(self, table: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._root}/history/{table}")

    def _inherited(self, table: str) -> DataFrame:
        if table not in _INHERITED_TABLES:
            return empty_df(
                self._spark, _STORED_SCHEMAS.get(table, _STAMP_SCHEMA)
            ).drop("data_run")
        if (imported_table := self._copy_of(table)).version:
            return imported_table.read()
        if self._history is None:
            return empty_df(self._spark, SCHEMAS[f"published_{table}"])
        return self._history.read(f"published_{table}")


def with_stamps(metrics: DataFrame, stamps: DataFrame) -> DataFrame:
    """Append a completion marker row to the metrics for each segment's run."""
    marker_exprs = ("'marker' AS block", f"'{STAMP}' AS metric", "'new' AS side")
    return union_all(
        [metrics, stamps.selectExpr("run_id", "segment", "refreshed_at", *marker_exprs)]
    )


def _resolve_heads(heads: DataFrame, stored: DataFrame) -> DataFrame:
    """Join heads to the stored rows they reference, deriving per-run columns from each head."""
    columns = {name: col(name) for name in stored.columns if name != "data_run"}
    if "changed" in columns:
        columns["changed"] &= col("data_changed")
    if "metric_value" in columns:
        is_kept = array_contains("kept_keys", struct(*METRIC_KEY))
        columns |= {
            "run_id": col("run_id"),
            "refreshed_at": col("refreshed_at"),
            "kept": is_kept,
        }
    joined = stored.join(heads, ["segment", "data_run"])
    return joined.select(*(expr.alias(name) for name, expr in columns.items()))


def _read(
    spark: SparkSession, root: str, table: str, run_names: Iterable[str]
) -> DataFrame:
    if not (paths := [_path(root, name, table) for name in run_names]):
        return empty_df(spark, _STORED_SCHEMAS[table])
    return (
        spark.read.schema(_STORED_SCHEMAS[table])
        .options(**STRICT_READ_OPTIONS)
        .parquet(*paths)
    )


def _path(root: str, run_name: str, table: str) -> str:
    return f"{root}/runs/{run_name}/{table}"
