"""Funnel and cohort analytics for product launches: run reports, publish and check dashboards."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from funnelworks import catalog
from funnelworks.dashboard.corrections import read_corrections
from funnelworks.dashboard.refresh import refresh
from funnelworks.dashboard.scope import Scope
from funnelworks.dashboard.snapshots import check_required_keys
from funnelworks.dashboard.store import DashboardStore
from funnelworks.functions.times import UNITS
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.plans.queries import segmentation_requests
from funnelworks.plans.segmentation import COUNT_COLUMNS, SegmentationRequest
from funnelworks.runtime import session_builder, temporary_intermediates
from funnelworks.sources.exports import load_exports, profile_columns
from funnelworks.sources.queries import source_sql_query
from funnelworks.sources.tables import Sources
from funnelworks.streaming.builders import make_incremental_builders

# Maximum number of rows to display when --output is not set.
MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("funnelworks").setLevel(logging.INFO)
    return options.command(options) or 0


def _cmd_list(options: Namespace) -> None:
    """List the built-in queries."""
    for name in sorted(catalog.QUERIES):
        print(f"{name:30} {catalog.get_query_description(name)}")


def _cmd_run(options: Namespace) -> None:
    """Run a built-in query."""
    query = catalog.QUERIES[options.name]
    available_kwargs = {"launch": _launch(options), "store": options.store}
    parameters = inspect.signature(query).parameters
    query_kwargs = {
        name: available_kwargs[name] for name in available_kwargs.keys() & parameters
    }
    if options.store and "store" not in query_kwargs:
        raise SystemExit(
            f"{options.name} keeps no tables; use --output to save its result"
        )
    for name, value in options.set:
        if name not in parameters:
            raise SystemExit(f"{options.name} has no parameter {name}")
        query_kwargs[name] = _parse_json_or_text(value)
    spark = _get_spark_session()
    with temporary_intermediates(spark):
        _write_or_show(query(spark, options.sources, **query_kwargs), options)


def _cmd_sql(options: Namespace) -> None:
    """Run Spark SQL over the source tables."""
    launch = _launch(options)
    parameters = dict(options.param)
    result = source_sql_query(
        _get_spark_session(), options.sources, launch, options.statement, parameters
    )
    _write_or_show(result, options)


def _cmd_count(options: Namespace) -> None:
    """Count an event, or its unique visitors, from --start to --as-of."""
    date_range = options.start, options.as_of.date()
    request = SegmentationRequest(
        options.event, *date_range, options.unit, options.type, dict(options.where)
    )
    counts = segmentation_requests(
        _get_spark_session(), options.sources, requests=[request]
    )
    _write_or_show(counts.drop("request_id").orderBy("period_start"), options)


def _cmd_refresh(options: Namespace) -> None:
    """Publish a daily run; show its quality notes, then a summary as one line of JSON."""
    spark = _get_spark_session()
    launch = _launch(options)
    scope = Scope(options.scope)
    tables = Sources(spark, options.sources, **dict(options.table))
    store = DashboardStore(spark, options.store, None if options.no_history else tables)
    refresh_kwargs = {}
    if options.incremental:
        refresh_kwargs["stand_ins"] = make_incremental_builders(
            tables, options.store, launch, scope
        )
    if options.corrections:
        refresh_kwargs["corrections"] = read_corrections(spark, options.corrections)
    if options.entered:
        refresh_kwargs["corrections"] = tables.metric_corrections
    if options.import_history:
        store.import_history(tables)
    run = refresh(tables, store, launch, scope, **refresh_kwargs)

    run.read("notes").select("segment", "kind", "message", "error").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    summary = {
        "run_id": run.run_id,
        "data_changed": run.data_changed(),
        "failed_builders": run.failed_builders,
        "export": run.export_folder,
    }
    print(json.dumps(summary))


def _cmd_check(options: Namespace) -> int:
    """Check that every dashboard contains each required key exactly once; exit with 1 if not."""
    if options.store:
        metrics = DashboardStore(_get_spark_session(), options.store).current("metrics")
    else:
        metrics = Sources(_get_spark_session(), options.history).published_metrics
    if metrics.isEmpty():
        print("FAILED: nothing has been published")
        return 1
    violations = check_required_keys(metrics)
    if violation_count := violations.count():
        violations.orderBy(*violations.columns).show(MAX_DISPLAY_ROWS, truncate=False)
        print(f"FAILED: {violation_count} required keys are missing or doubled")
        return 1
    print("OK: every dashboard holds each required key exactly once")
    return 0


def _load(options: Namespace) -> None:
    """Load the databases' CSV exports into typed tables, and profile every column."""
    _write_or_show(
        profile_columns(
            load_exports(_get_spark_session(), options.exports, options.store)
        ),
        options,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="funnelworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    source_parser = _build_source_parser()
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}

    add_command("list", _cmd_list)

    run_parser = add_command("run", _cmd_run, source_parser, output_parser)
    run_parser.add_argument("name", choices=sorted(catalog.QUERIES), metavar="name")
    run_parser.add_argument(
        "--store", help="the folder in which the job keeps its tables between runs"
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
        **key_value_kwargs,
    )

    count_parser = add_command("count", _cmd_count, source_parser, output_parser)
    count_parser.add_argument("event", help="the event's exact name")
    count_parser.add_argument("--unit", choices=UNITS, default="day")
    count_parser.add_argument("--type", choices=list(COUNT_COLUMNS), default="general")
    count_parser.add_argument(
        "--where",
        metavar="NAME=TEXT",
        help="as in props.app.version=3",
        **key_value_kwargs,
    )

    sql_parser = add_command("sql", _cmd_sql, source_parser, output_parser)
    sql_parser.add_argument(
        "statement", help="SQL in which :name stands for a parameter"
    )
    sql_parser.add_argument(
        "--param",
        metavar="NAME=VALUE",
        help="a parameter, bound as text",
        **key_value_kwargs,
    )

    refresh_parser = add_command("refresh", _cmd_refresh, source_parser)
    refresh_parser.add_argument(
        "--store", required=True, help="the folder of the published runs"
    )
    refresh_parser.add_argument(
        "--scope", choices=[s.value for s in Scope], default=Scope.OVERALL.value
    )
    refresh_parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        help="a table that lies elsewhere",
        **key_value_kwargs,
    )
    corrections_group = refresh_parser.add_mutually_exclusive_group()
    corrections_group.add_argument(
        "--corrections", help="a CSV file of values entered by hand"
    )
    corrections_group.add_argument(
        "--entered", action="store_true", help="apply metric_corrections"
    )
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="read only new events and forms"
    )
    history_group = refresh_parser.add_mutually_exclusive_group()
    history_group.add_argument(
        "--no-history", action="store_true", help="ignore the published_* tables"
    )
    history_group.add_argument(
        "--import-history", action="store_true", help="copy them to the store"
    )

    check_source_group = add_command("check", _cmd_check).add_mutually_exclusive_group(
        required=True
    )
    check_source_group.add_argument("--store", help="the folder of the published runs")
    check_source_group.add_argument(
        "--history", help="a folder that holds published_metrics.parquet"
    )

    load_parser = add_command("load-exports", _load, output_parser)
    load_parser.add_argument(
        "--exports", required=True, help="the folder that holds <table>.csv"
    )
    load_parser.add_argument(
        "--store", required=True, help="the folder for the typed tables"
    )
    return parser


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--sources", required=True, help="the folder that holds <table>.parquet"
    )
    launch_group = parser.add_argument_group("launch")
    type_converters = {date: date.fromisoformat, datetime: _parse_timestamp, str: str}
    for setting in fields(Launch):
        launch_group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=type_converters[setting.type],
            default=getattr(DEFAULT_LAUNCH, setting.name),
            help="default: %(default)s",
        )
    return parser


def _launch(options: Namespace) -> Launch:
    return Launch(
        **{setting.name: getattr(options, setting.name) for setting in fields(Launch)}
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or "now" into naive UTC. Assume UTC if there is no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
