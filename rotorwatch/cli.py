"""Command-line interface for wind-turbine telemetry and predictive maintenance jobs."""

from __future__ import annotations

import csv
import json
import logging
import signal
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from functools import partial
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch import schema
from rotorwatch.functions.cascade import Thresholds
from rotorwatch.functions.indicators import FORMULAS, SERVING
from rotorwatch.functions.times import utc_now
from rotorwatch.jobs import comparison, features, files, lake, scoring, training
from rotorwatch.model.recipes import RECIPES, BoostedTrees, Recipe
from rotorwatch.operators.arrivals import BATCH_EVENTS
from rotorwatch.operators.feature_view import TURBINE_FEATURES
from rotorwatch.operators.quality import list_violations
from rotorwatch.operators.replay import EVENTS_PER_SECOND
from rotorwatch.operators.reshape import create_literal_df
from rotorwatch.plans.catalog import QUERIES
from rotorwatch.session import build_session, object_store_settings
from rotorwatch.sources.broker import read_topic
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.inputs import read_files
from rotorwatch.sources.lake import DEFAULT_BUCKETS, Lake
from rotorwatch.sources.online import KEY_RETENTION, OnlineStore
from rotorwatch.sources.storage import Storage
from rotorwatch.sources.tables import ConflictError
from rotorwatch.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from rotorwatch.streaming import summaries
from rotorwatch.streaming.batching import MESSAGE_ORDER, OrderedBatches
from rotorwatch.streaming.ingest import Push, start_ingest, start_online_features
from rotorwatch.streaming.notifications import BATCH_SCORES, start_decision_changes
from rotorwatch.streaming.runner import REFRESH_INTERVAL, Schedule, Stream
from rotorwatch.streaming.scoring import (
    BoardHistory,
    FleetStatus,
    start_what_if_answers,
)

log = logging.getLogger("rotorwatch")

Argument = Callable[[ArgumentParser], object]
Command = Callable[[Namespace], int | None]

_COMMANDS: dict[Command, Sequence[Argument]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a session if `spark` is not provided."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = object_store_settings(args.object_store) if args.object_store else {}
    args.spark = spark or build_session(args.master, spark_conf)
    if "root" in args:
        args.warehouse = Warehouse(
            args.spark, args.root, args.namespace, dict(args.option)
        )
    try:
        return args.run(args) or 0
    except (FileNotFoundError, schema.SchemaError, ConflictError) as error:
        log.error("%s", error)
        return 1


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rotorwatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--object-store", metavar="URL", help="endpoint for s3a:// locations"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_argument in arguments:
            add_argument(subparser)
    return parser


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _arg(name: str, help_text: str, **kwargs: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


_WAREHOUSE_ARGS = (
    _arg("root", "location of the warehouse", metavar="warehouse"),
    _arg("--namespace", "namespace of its tables", default=DEFAULT_NAMESPACE),
    _arg(
        "--option",
        "a Parquet option and its value",
        nargs=2,
        action="append",
        default=[],
    ),
)
_INBOX_ARGS = (
    _arg("inbox", "folder of message files"),
    _arg(
        "--format",
        "format of those files",
        choices=["parquet", "json"],
        default="parquet",
    ),
)
_STREAM_ARGS = (
    *_INBOX_ARGS,
    _arg(
        "--batch-size",
        "events per micro-batch, taken in the order of their ids",
        type=int,
    ),
    _arg("--max-batches", "stop after so many micro-batches", type=int, default=0),
    _arg(
        "--follow", "wait for more input once the inbox is drained", action="store_true"
    ),
)
_EVENT_SOURCE_ARGS = (
    *_STREAM_ARGS,
    _arg("--kafka", "read the topic named by `inbox` here", metavar="SERVERS"),
)
_THRESHOLD_ARGS = tuple(
    _arg(f"--{name}", f"{name} threshold (default: {value})", type=float, default=value)
    for name, value in asdict(Thresholds()).items()
)
_TURBINES_ARG = _arg("turbines", "turbine ids, or one file that lists them", nargs="+")
_AT_ARG = _arg(
    "--at", "the instant, in ISO form (default: now)", type=datetime.fromisoformat
)
_BUCKETS_ARG = _arg(
    "--buckets", "folders for a new lake's turbines", type=int, default=DEFAULT_BUCKETS
)
_OUTPUT_ARG = _arg(
    "--output", "write the result to this new Parquet folder instead of printing it"
)
_RETENTION_ARG = _arg(
    "--retention",
    "spare what was replaced within so many hours, for readers in progress",
    type=lambda hours: timedelta(hours=float(hours)),
    default=timedelta(0),
)
_MODEL_ARGS = (
    _arg("--recipe", "kind of model", choices=RECIPES, default=BoostedTrees.name),
    _arg(
        "--set",
        "a setting of the recipe and its value",
        nargs=2,
        action="append",
        default=[],
    ),
    _arg(
        "--formulas",
        "indicator formulas to learn on",
        choices=FORMULAS,
        default=SERVING,
    ),
)

# Streaming append targets that have a custom table layout.
_TABLE_FACTORIES = {
    "hourly_health": summaries.hourly_health_table,
    "distinct_readings": summaries.distinct_reading_table,
}
_APPEND_ONLY_TABLES = (
    "event_quarantine",
    "decision_changes",
    "fleet_board_history",
    scoring.WHAT_IF_TABLE,
    scoring.WHAT_IF_REJECT_TABLE,
)
_STREAM_CONSUMERS = {
    "online-features": start_online_features,
    "turbine-kpis": summaries.start_turbine_kpis,
    "hourly-health": summaries.start_hourly_health,
    "distinct-readings": summaries.start_distinct_readings,
}


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("--recreate", "drop the existing lake table first", action="store_true"),
    _BUCKETS_ARG,
    _arg("--load", "Parquet or CSV telemetry to append", metavar="SOURCE"),
)
def init(args: Namespace) -> None:
    """Create the lake table if it is missing, without consuming any events."""
    table = Lake(args.warehouse).create(args.recreate, args.buckets)
    if args.load:
        _print_metrics(
            loaded=table.append(read_files(args.spark, args.load, schema.TELEMETRY))
        )


@_register_command(
    _arg("source", "Parquet or CSV file of readings"),
    *_INBOX_ARGS,
    _arg(
        "--turbines",
        "turbine ids, or one file that lists them (default: all)",
        nargs="+",
    ),
    _arg("--events", "cut or repeat the file to so many events", type=int),
    _arg(
        "--rate",
        "events per second of event time",
        type=float,
        default=EVENTS_PER_SECOND,
    ),
    _arg(
        "--file-events",
        "events per message file",
        type=int,
        default=Inbox.rows_per_file,
    ),
)
def replay(args: Namespace) -> None:
    """Replay a file of readings into an inbox as sensor events, round-robin across turbines."""
    readings_df = read_files(
        args.spark, args.source, schema.LABELLED_READINGS, [schema.LABEL]
    )
    inbox = Inbox(args.spark, args.inbox, args.format, args.file_events)
    turbines_df = _load_turbine_ids(args) if args.turbines else None
    files.replay_readings(readings_df, inbox, turbines_df, args.events, rate=args.rate)


@_register_command(
    *_WAREHOUSE_ARGS,
    *_EVENT_SOURCE_ARGS,
    _BUCKETS_ARG,
    _arg(
        "--strict",
        "fail on a malformed event instead of quarantining it",
        action="store_true",
    ),
    _arg(
        "--push",
        "which value the online table keeps",
        choices=[mode.value for mode in Push],
        default=Push.BY_EVENT_TIME.value,
    ),
)
def ingest(args: Namespace) -> None:
    """Ingest sensor events into the lake and push fresh features to the online table."""
    push_mode = Push(args.push)
    if push_mode is Push.BY_ARRIVAL:
        # Batch boundaries determine which value arrives last, so they must not vary by cluster.
        args.batch_size = args.batch_size or BATCH_EVENTS
    options = {"strict": args.strict, "push": push_mode, "buckets": args.buckets}
    _run_stream(args, "ingest", partial(start_ingest, args.warehouse, **options))


@_register_command(*_WAREHOUSE_ARGS, *_INBOX_ARGS)
def merge_backlog(args: Namespace) -> None:
    """Insert inbox readings missing from the lake, to recover from a lost ingest checkpoint."""
    result = lake.merge_backlog(
        args.warehouse, Inbox(args.spark, args.inbox, args.format).backlog()
    )
    _print_metrics(
        inserted=result.inserted, skipped=result.skipped, rejected=result.rejected
    )


@_register_command(
    _arg("table", "the table to keep", choices=_STREAM_CONSUMERS),
    *_WAREHOUSE_ARGS,
    *_EVENT_SOURCE_ARGS,
)
def keep(args: Namespace) -> None:
    """Incrementally update a table from the sensor event stream."""
    _run_stream(
        args,
        args.table.replace("-", "_"),
        partial(_STREAM_CONSUMERS[args.table], args.warehouse),
    )


@_register_command(*_WAREHOUSE_ARGS, _OUTPUT_ARG)
def verify(args: Namespace) -> None:
    """Report the lake's data volume, latest commits and per-turbine KPIs."""
    verification = lake.verify(args.warehouse)
    commits_df = Lake(args.warehouse).status().orderBy("commit_no", ascending=False)
    _show_tables(verification.summary, commits_df)
    _write_result(verification.report.orderBy("scope", "turbine_id"), args.output)


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("statement", "Spark SQL over the view sensor_telemetry_view"),
    _OUTPUT_ARG,
)
def sql(args: Namespace) -> None:
    """Query the lake with Spark SQL."""
    Lake(args.warehouse).create_view()
    _write_result(args.spark.sql(args.statement), args.output)


@_register_command(
    *_WAREHOUSE_ARGS,
    _RETENTION_ARG,
    _arg(
        "--table",
        "compact this table instead of the lake",
        choices=[*_TABLE_FACTORIES, *_APPEND_ONLY_TABLES],
    ),
)
def compact(args: Namespace) -> None:
    """Compact a table's small files into larger ones. Stop the stream writing to it first."""
    if not args.table:
        Lake(args.warehouse).compact(args.retention)
    elif args.table in _TABLE_FACTORIES:
        _TABLE_FACTORIES[args.table](args.warehouse).compact()
    else:
        args.warehouse.table(args.table).compact()


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("table", "name of a table in the warehouse"),
    _RETENTION_ARG,
    _arg(
        "--archive",
        "move them to the archive; stop its writer first",
        action="store_true",
    ),
)
def replaced(args: Namespace) -> None:
    """List the data directories that are not part of a table's current version."""
    table = args.warehouse.table(args.table)
    for directory in table.replaced_folders(args.retention):
        print(f"{table.data_folder}/{directory}")
    if args.archive:
        table.archive_replaced(args.retention)


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("--dates", "redo only these", type=date.fromisoformat, nargs="+"),
)
def daily_kpis(args: Namespace) -> None:
    """Update the daily per-turbine KPI table from the lake."""
    source = Lake(args.warehouse)
    readings_df = source.read_dates(args.dates) if args.dates else source.read()
    _show_tables(lake.update_daily_kpis(args.warehouse, readings_df, args.dates))


@_register_command(*_WAREHOUSE_ARGS)
def screen(args: Namespace) -> None:
    """Validate sensor ranges, splitting the lake's readings into valid and rejected rows."""
    _, rejected_df = lake.validate_ranges(args.warehouse, Lake(args.warehouse).read())
    _show_tables(list_violations(rejected_df).groupBy("sensor").count())


@_register_command(*_WAREHOUSE_ARGS, *_INBOX_ARGS)
def republish(args: Namespace) -> None:
    """Republish the lake's readings to an inbox as sensor events."""
    files.republish(
        Lake(args.warehouse).read(), Inbox(args.spark, args.inbox, args.format)
    )


@_register_command(
    *_WAREHOUSE_ARGS, _arg("source", "table of CSV lines, by file_id and line_no")
)
def load_csv(args: Namespace) -> None:
    """Load labelled CSV files with per-file headers and quarantine invalid input."""
    lines_df = read_files(args.spark, args.source, schema.CSV_LINES)
    files.load_csv_lines(args.warehouse, lines_df)


@_register_command(*_WAREHOUSE_ARGS, _arg("source", "Parquet or CSV file of readings"))
def build_features(args: Namespace) -> None:
    """Overwrite the offline feature table with features computed from a file."""
    features.build_offline(args.warehouse, args.source)


@_register_command(*_WAREHOUSE_ARGS, _AT_ARG)
def materialize(args: Namespace) -> None:
    """Load each turbine's latest valid offline features into the online table."""
    offline_df = args.warehouse.table(TURBINE_FEATURES.source).read()
    online_df = features.materialize_online(
        args.warehouse, offline_df, args.at or utc_now()
    )
    _show_tables(online_df.groupBy("source").count())


@_register_command(*_WAREHOUSE_ARGS)
def rebuild_online(args: Namespace) -> None:
    """Rebuild the online table from the lake, for example after failed pushes."""
    features.rebuild_online(args.warehouse, Lake(args.warehouse).read())


@_register_command(
    *_WAREHOUSE_ARGS,
    _AT_ARG,
    _arg("--days", "retention", type=float, default=KEY_RETENTION.days),
)
def expire(args: Namespace) -> None:
    """Drop the online rows that were not written within the retention period."""
    keys_df = OnlineStore(args.warehouse).expire(
        args.at or utc_now(), timedelta(days=args.days)
    )
    _show_tables(keys_df.groupBy("expired").count())


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("train", "labelled Parquet or CSV file to learn from"),
    _arg("test", "labelled Parquet or CSV file to evaluate on"),
    *_MODEL_ARGS,
)
def train(args: Namespace) -> None:
    """Train, evaluate and save the maintenance model."""
    run = training.train(
        args.warehouse, args.train, args.test, _build_recipe(args), args.formulas
    )
    _show_tables(
        run.label_distribution,
        run.confusion_matrix,
        run.classification_report,
        run.importances,
    )


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("train", "labelled Parquet or CSV file to learn from"),
    _arg(
        "scores",
        "Parquet or CSV file of the deployed model's scores and their inspections",
    ),
    *_MODEL_ARGS,
    *_THRESHOLD_ARGS,
)
def compare(args: Namespace) -> None:
    """Train a candidate model and compare it with the deployed model using inspection labels."""
    labelled_df = read_files(
        args.spark, args.train, schema.LABELLED_READINGS, ["turbine_id"]
    )
    scores_df = read_files(args.spark, args.scores, schema.CLASS_SCORES)
    inputs = (labelled_df, scores_df, Lake(args.warehouse).read())
    options = (_build_recipe(args), args.formulas, _build_thresholds(args))
    result = comparison.compare_retrained(args.warehouse, *inputs, *options)
    _show_tables(result.outcomes)
    _print_metrics(without_reading=result.without_reading)


@_register_command(*_WAREHOUSE_ARGS, _TURBINES_ARG, *_THRESHOLD_ARGS)
def diagnose(args: Namespace) -> None:
    """Diagnose turbines from their online features."""
    requests_df = _load_turbine_ids(args).selectExpr(
        "turbine_id AS request_id", "turbine_id"
    )
    responses_df = _scorer(args).diagnose(
        requests_df, OnlineStore(args.warehouse).read()
    )
    _show_tables(
        responses_df.select(
            "turbine_id", "found", "icon", "status", "risk_pct", "rule_text"
        )
    )


@_register_command(*_WAREHOUSE_ARGS, _TURBINES_ARG, *_THRESHOLD_ARGS)
def board(args: Namespace) -> None:
    """Publish the fleet board for the monitored turbines."""
    _show_tables(
        _scorer(args).publish_board(
            OnlineStore(args.warehouse).read(), _load_turbine_ids(args)
        )
    )


@_register_command(*_WAREHOUSE_ARGS, *_STREAM_ARGS, *_THRESHOLD_ARGS)
def what_if(args: Namespace) -> None:
    """Score the what-if requests in an inbox."""
    start_stream = partial(start_what_if_answers, _scorer(args))
    _run_stream(args, "what_if_answers", start_stream, schema.PREDICT_REQUESTS)


@_register_command(*_WAREHOUSE_ARGS, *_THRESHOLD_ARGS)
def backfill(args: Namespace) -> None:
    """Score all historical readings in the lake."""
    _show_tables(
        _scorer(args).backfill(Lake(args.warehouse).read()).groupBy("decision").count()
    )


@_register_command(
    *_WAREHOUSE_ARGS,
    *_EVENT_SOURCE_ARGS,
    *_THRESHOLD_ARGS,
    _BUCKETS_ARG,
    _arg("--turbines", "keep every board of these turbines instead", nargs="+"),
    _arg(
        "--every",
        "seconds between refreshes",
        type=float,
        default=REFRESH_INTERVAL.seconds,
    ),
)
def live(args: Namespace) -> None:
    """Ingest sensor events while periodically refreshing the fleet status table."""
    scorer = _scorer(args)
    status = (
        BoardHistory(scorer, _load_turbine_ids(args))
        if args.turbines
        else FleetStatus(scorer)
    )
    start_stream = partial(start_ingest, args.warehouse, buckets=args.buckets)
    _run_stream(
        args,
        "ingest",
        start_stream,
        refresh=status.refresh,
        every=timedelta(seconds=args.every),
    )


@_register_command(*_WAREHOUSE_ARGS, *_STREAM_ARGS, *_THRESHOLD_ARGS)
def notify(args: Namespace) -> None:
    """Stream scores from an inbox and record a notification when a turbine's decision changes."""
    args.batch_size = args.batch_size or BATCH_SCORES
    start_stream = partial(
        start_decision_changes, args.warehouse, thresholds=_build_thresholds(args)
    )
    _run_stream(args, "decision_changes", start_stream, schema.CLASS_SCORES)


@_register_command(
    *_WAREHOUSE_ARGS,
    _arg("source", "Parquet or CSV file of class probabilities"),
    *_THRESHOLD_ARGS,
)
def decide(args: Namespace) -> None:
    """Publish decisions from any model's scores and quarantine invalid scores."""
    scores_df = read_files(
        args.spark, args.source, schema.CLASS_SCORES, ["inspected_label"]
    )
    decisions_df = scoring.record_decisions(
        args.warehouse, scores_df, _build_thresholds(args)
    )
    _show_tables(decisions_df.groupBy("status").count())


@_register_command(*_WAREHOUSE_ARGS)
def health(args: Namespace) -> int:
    """Run health checks on the model, the online table and the lake."""
    statuses = scoring.check_health(args.warehouse)
    _print_metrics(**statuses)
    return int(set(statuses.values()) != {"ok"})


@_register_command(
    _arg("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    _arg("data_dir", "folder of input tables"),
    _OUTPUT_ARG,
)
def query(args: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    _write_result(QUERIES[args.name](args.spark, args.data_dir), args.output)


def _run_stream(
    args: Namespace,
    name: str,
    start_stream: Callable[[DataFrame, Schedule], Stream],
    columns: StructType = schema.MESSAGES,
    refresh: Callable[[], object] = lambda: None,
    every: timedelta = REFRESH_INTERVAL,
) -> None:
    """Run the named stream, reading from a Kafka topic, ordered inbox batches or inbox files."""
    schedule = Schedule(follow=args.follow, max_batches=args.max_batches)
    inbox = Inbox(args.spark, args.inbox, args.format)
    queue_path = args.warehouse.queue(name)
    if getattr(args, "kafka", None):
        kafka_df = read_topic(args.spark, args.kafka, args.inbox, args.batch_size)
        return _await_stream(start_stream(kafka_df, schedule), refresh, every)
    # A checkpoint tracks either inbox files or queue files, so switching would reprocess data.
    storage = Storage(args.spark, queue_path)
    has_checkpoint = storage.exists(args.warehouse.checkpoint(name))
    if has_checkpoint and storage.exists(queue_path) != bool(args.batch_size):
        raise ConflictError(
            f"give --batch-size on every run of the stream {name}, or on none"
        )
    if not args.batch_size:
        return _await_stream(
            start_stream(inbox.stream(columns), schedule), refresh, every
        )
    sort_keys = MESSAGE_ORDER if columns == schema.MESSAGES else columns.names[:1]
    batches = OrderedBatches(
        inbox, queue_path, args.batch_size, columns, sort_keys, args.follow
    )
    try:
        return _await_stream(
            start_stream(batches.rows, schedule),
            lambda: (batches.check(), refresh()),
            every,
        )
    finally:
        batches.stop()


def _await_stream(
    stream: Stream, refresh: Callable[[], object], every: timedelta
) -> None:
    """Await stream termination and print its metrics. Stop gracefully on SIGINT or SIGTERM."""
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    # The signal handler interrupts a Spark call, so the stream must be stopped from another thread.
    old_handlers = [
        signal.signal(sig, lambda *_: Thread(target=stream.stop).start())
        for sig in stop_signals
    ]
    try:
        _print_metrics(**stream.finish(refresh, every))
    finally:
        for sig, handler in zip(stop_signals, old_handlers):
            signal.signal(sig, handler)


def _build_recipe(args: Namespace) -> Recipe:
    return RECIPES[args.recipe](**{name: json.loads(value) for name, value in args.set})


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.urgent, args.suggested, args.cumulated)


def _scorer(args: Namespace) -> scoring.Scorer:
    return scoring.Scorer(args.warehouse, _build_thresholds(args))


def _load_turbine_ids(args: Namespace) -> DataFrame:
    if all(value.lstrip("-").isdigit() for value in args.turbines):
        return create_literal_df(
            args.spark, ({"turbine_id": f"{value}L"} for value in args.turbines)
        )
    return read_files(args.spark, args.turbines[0], schema.TURBINE_LIST)


def _write_result(df: DataFrame, output_path: str | None) -> None:
    """Write Parquet to `output_path` if set; otherwise print CSV, one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _show_tables(*dfs: DataFrame) -> None:
    """Preview DataFrames that are small or that the command has already written in full."""
    for df in dfs:
        df.show(truncate=False)


def _print_metrics(**metrics: object) -> None:
    print(json.dumps(metrics))
