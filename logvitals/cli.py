"""Service-health analytics over request logs: build, refresh and query a warehouse."""

from __future__ import annotations

import dataclasses
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logvitals.functions import clock
from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.operators import monitors, narrative, silver
from logvitals.operators.semantic import SERVICE_HEALTH, Condition, InvalidTermError
from logvitals.plans import build, panels, reads, repair, reports, update
from logvitals.queries.catalog import all_queries
from logvitals.queries.recording import MissingInputError, WarehouseSource
from logvitals.session import get_session
from logvitals.sources import inputs, schemas
from logvitals.sources.table import Table
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import bounded, feed, ingest, notifications, refresh
from logvitals.streaming.runtime import Schedule, await_run_report, run_chain

_INGEST_STREAMS = {
    "deliveries": ingest.land_deliveries,
    "payloads": ingest.land_payloads,
    "lines": ingest.land_lines,
    "broker": ingest.land_broker_records,
}
_WATCH_STREAMS = {
    **{table: partial(bounded.append_final, table) for table in bounded.FINAL_TABLES},
    "alert_outbox": notifications.notify_alerts,
    "failure_pairs": notifications.record_failure_pairs,
}
_PANELS = {
    "freshness": panels.freshness,
    "feed": panels.raw_feed,
    "health": panels.health,
    "worst": panels.worst_service,
    "cause": panels.root_cause,
}


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a deliveries table into Bronze, replacing the previous load, and build all layers."""
    warehouse = Warehouse(spark, options.warehouse)
    build.build_all(
        warehouse, spark.read.schema(schemas.DELIVERIES).parquet(options.source)
    )
    return build.summarize_layers(warehouse)


def _rebuild(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the derived layers from all data in Bronze."""
    warehouse = _open_existing_warehouse(spark, options)
    build.build_from_bronze(warehouse)
    return build.summarize_layers(warehouse)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest a stream into Bronze without updating the derived layers."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        await_run_report(
            _INGEST_STREAMS[options.format](
                _read_source_stream(spark, options),
                warehouse,
                options.progress,
                _build_schedule(options),
            )
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh Silver, Gold and Serving from Bronze; with --source, also ingest that source."""
    warehouse = Warehouse(spark, options.warehouse)
    schedule = _build_schedule(options)
    jobs = [
        partial(
            refresh.follow_bronze,
            warehouse,
            f"{options.progress}/layers",
            schedule,
            options.files_per_batch,
        )
    ]
    if options.source:
        ingest_checkpoint = f"{options.progress}/{options.format}"
        jobs.insert(
            0,
            partial(
                _INGEST_STREAMS[options.format],
                _read_source_stream(spark, options),
                warehouse,
                ingest_checkpoint,
                schedule,
            ),
        )
    else:
        _open_existing_warehouse(spark, options)
    print(*run_chain(schedule, *jobs), sep="\n")


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run an event-time stream that appends rows once they are final."""
    job = _WATCH_STREAMS[options.table]
    deliveries = feed.stream_with_arrival_time(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    schedule = _build_schedule(options)
    prefilter = (
        bounded.might_be_failure()
        if job is notifications.record_failure_pairs
        else None
    )
    checkpoint_dir = options.progress
    max_files = options.files_per_batch
    print(
        feed.run_in_landing_order(
            job,
            deliveries,
            warehouse,
            checkpoint_dir,
            schedule,
            max_files,
            needed=prefilter,
        )
    )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Bring the layers, alert outbox and incident reports up to date with the ingested data."""
    refresh.catch_up(_open_existing_warehouse(spark, options), options.progress)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a range of Gold minutes and their Silver events from Bronze."""
    warehouse = _open_existing_warehouse(spark, options)
    repair.backfill_gold(warehouse, warehouse.bronze.read(), options.start, options.end)


def _replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair and replay quarantined deliveries, and show the service minutes with recovered records."""
    if unknown_keys := {key for key, _, _ in options.repair} - set(silver.PAYLOAD_KEYS):
        raise SystemExit(
            f"Unknown payload key {min(unknown_keys)!r}. Known: {', '.join(silver.PAYLOAD_KEYS)}."
        )
    warehouse = _open_existing_warehouse(spark, options)
    repair.replay_quarantine(
        warehouse,
        {key: (pattern, replacement) for key, pattern, replacement in options.repair},
    )
    return repair.with_recovered_counts(warehouse).where("recovered_count > 0")


def _monitor(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish an alert for each period of malformed, late or missing data from a producer, and show the latest."""
    thresholds = monitors.AlertThresholds(
        **{
            name: getattr(options, name)
            for name in dataclasses.asdict(monitors.DEFAULT_THRESHOLDS)
        }
    )
    return reports.publish_ingest_alerts(
        _open_existing_warehouse(spark, options), thresholds
    ).orderBy("last_interval", ascending=False)


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a table of change records to Silver, Gold and Serving."""
    changes = spark.read.schema(schemas.EVENT_CHANGES).parquet(options.source)
    return update.apply_changes(
        _open_existing_warehouse(spark, options), changes, options.label
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the mutable tables and list the superseded directories."""
    warehouse = _open_existing_warehouse(spark, options)
    update.compact(warehouse)
    for table in (warehouse.bronze.loaded, *warehouse.tables().values()):
        for path in table.superseded_folders() if isinstance(table, Table) else ():
            print(path)


def _panel(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a dashboard panel."""
    return _PANELS[options.name](_open_existing_warehouse(spark, options), options.now)


def _query_semantic_layer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the semantic layer for metrics or row-level facts, by name or synonym."""
    warehouse = _open_existing_warehouse(spark, options)
    conditions = [_parse_condition(*clause) for clause in options.where]
    return reads.query_serving(
        warehouse,
        options.terms,
        options.by,
        conditions,
        options.service,
        options.minutes,
        options.now,
    )


def _parse_condition(term: str, operator: str, raw_value: str) -> Condition:
    parsers = {
        "service": str,
        "minute_bucket": lambda value: clock.timestamp_literal(
            datetime.fromisoformat(value)
        ),
    }
    parse = parsers.get(SERVICE_HEALTH.resolve(term, "dimension", "fact").name, float)
    return (
        term,
        operator,
        (
            list(map(parse, raw_value.split(",")))
            if operator == "in"
            else parse(raw_value)
        ),
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL against the layers, auxiliary tables and reports; SHOW VIEWS lists their names."""
    return reads.sql(_open_existing_warehouse(spark, options), options.statement)


def _incidents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish alerts, incident reports, timelines and narratives, and show the latest incidents."""
    warehouse = _open_existing_warehouse(spark, options)
    events = warehouse.silver.read()
    gold = warehouse.gold.read()
    reports.publish_alerts(warehouse, gold, options.threshold)
    warehouse.publish(
        "incident_narrative",
        narrative.build_narratives(events, gold, options.threshold),
    )
    report = reports.publish_incident_report(warehouse, events, gold, options.threshold)
    return report.orderBy(report["start_minute"].desc(), "service").select("summary")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a directory of recorded inputs or on a warehouse's materialized layers."""
    query = all_queries()[options.name]
    time_kwargs = {
        name: options.now
        for name in ("now", "cutoff")
        if name in inspect.signature(query).parameters
    }
    if not options.data and not options.warehouse:
        raise SystemExit("Give --data, --warehouse or both.")
    if options.now and not time_kwargs:
        raise SystemExit(f"{options.name} covers all history and takes no --now.")
    source = (
        WarehouseSource(_open_existing_warehouse(spark, options), options.data)
        if options.warehouse
        else options.data
    )
    return query(spark, source, **time_kwargs)


def _open_existing_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the warehouse or exit if it is missing, so a mistyped path is not mistaken for a healthy warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.bronze.exists():
        raise SystemExit(
            f"There is no warehouse at {options.warehouse}. Run build or ingest first."
        )
    return warehouse


def _read_source_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        if options.format != "broker":
            raise SystemExit("--kafka goes with --format broker.")
        return inputs.stream_kafka(spark, options.kafka, options.source)
    if options.format in ("payloads", "lines"):
        return inputs.stream_lines(spark, options.source, options.files_per_batch)
    schema = (
        schemas.BROKER_RECORDS if options.format == "broker" else schemas.DELIVERIES
    )
    return inputs.stream_parquet(spark, options.source, schema, options.files_per_batch)


def _build_schedule(options: Namespace) -> Schedule:
    return Schedule(options.interval, options.drain)


def _build_parser() -> ArgumentParser:
    warehouse_args, source_args, stream_args, ingest_args, output_args, time_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    source_args.add_argument("--source", required=True, help="file or folder to read")
    stream_args.add_argument(
        "--progress",
        required=True,
        help="folder in which this stream keeps its progress",
    )
    stream_args.add_argument(
        "--interval",
        default=Schedule.interval,
        help="time between batches (default: %(default)s)",
    )
    stream_args.add_argument(
        "--drain",
        action="store_true",
        help="stop when the input that is there has been read",
    )
    stream_args.add_argument(
        "--files-per-batch",
        type=int,
        help="read at most this many new files in a batch",
    )
    ingest_args.add_argument("--format", choices=_INGEST_STREAMS, default="deliveries")
    ingest_args.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read from these brokers; --source then names the topics",
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
    )
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing",
    )
    time_args.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless stated (default: the clock)",
    )

    parser = ArgumentParser(prog="logvitals", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("build", _build, source_args, warehouse_args, output_args)
    add_command("rebuild", _rebuild, warehouse_args, output_args)
    add_command(
        "ingest", _ingest, source_args, warehouse_args, stream_args, ingest_args
    )
    add_command(
        "refresh", _refresh, warehouse_args, stream_args, ingest_args
    ).add_argument("--source", help="file or folder to ingest")
    add_command("watch", _watch, source_args, warehouse_args, stream_args).add_argument(
        "table", choices=_WATCH_STREAMS
    )
    subparser = add_command("catch-up", _catch_up, warehouse_args)
    subparser.add_argument(
        "--progress",
        required=True,
        help="folder in which its streams keep their progress",
    )
    subparser = add_command("replay", _replay, warehouse_args, output_args)
    subparser.add_argument(
        "--repair",
        required=True,
        nargs=3,
        action="append",
        metavar=("KEY", "PATTERN", "REPLACEMENT"),
    )
    subparser = add_command("monitor", _monitor, warehouse_args, output_args)
    for name, default in dataclasses.asdict(monitors.DEFAULT_THRESHOLDS).items():
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help="default: %(default)s",
        )
    subparser = add_command("backfill", _backfill, warehouse_args)
    subparser.add_argument(
        "--start",
        required=True,
        type=datetime.fromisoformat,
        help="first minute, inclusive",
    )
    subparser.add_argument(
        "--end",
        required=True,
        type=datetime.fromisoformat,
        help="end of the range, exclusive",
    )
    subparser = add_command("merge", _merge, source_args, warehouse_args, output_args)
    subparser.add_argument(
        "--label",
        required=True,
        help="name of this batch of changes; a label is applied only once",
    )
    add_command("compact", _compact, warehouse_args)
    add_command("panel", _panel, warehouse_args, time_args, output_args).add_argument(
        "name", choices=_PANELS
    )
    subparser = add_command(
        "ask", _query_semantic_layer, warehouse_args, time_args, output_args
    )
    subparser.add_argument("terms", nargs="+", metavar="METRIC_OR_FACT")
    subparser.add_argument(
        "--where",
        nargs=3,
        action="append",
        default=[],
        metavar=("TERM", "COMPARISON", "VALUE"),
    )
    subparser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    subparser.add_argument("--service", help="only this service")
    subparser.add_argument(
        "--minutes", type=int, help="only this many minutes back from now"
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    subparser = add_command("incidents", _incidents, warehouse_args, output_args)
    subparser.add_argument(
        "--threshold",
        type=float,
        default=DEGRADED_ERROR_RATE,
        help="error rate that is degraded",
    )
    subparser = add_command("query", _query, time_args, output_args)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    subparser.add_argument(
        "--data", help="folder with log_deliveries.parquet and the other inputs"
    )
    subparser.add_argument(
        "--warehouse", help="read the layers stored here instead of computing them"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    try:
        result = options.run(spark or get_session(), options)
    except (InvalidTermError, MissingInputError) as error:
        raise SystemExit(str(error)) from error
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
