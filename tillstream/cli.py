"""Command-line interface. Run `python -m tillstream <command> --help` for each job's arguments."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch.backfill import backfill
from tillstream.batch.compaction import compact_by_sale_time
from tillstream.batch.export import export_by_month
from tillstream.batch.publish import (
    publish,
    publish_ingest_and_report,
    publish_with_receipts,
)
from tillstream.operators import dashboard
from tillstream.operators.delivery import audit_receipts
from tillstream.operators.synthetic import LOOKBACK, SalesGenerator
from tillstream.plans.catalog import get_named_queries
from tillstream.schema import (
    DEFAULT_TOPIC,
    PROGRESS_SCHEMA,
    RECEIPT_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tillstream.session import build_session
from tillstream.sources.folders import stream_parquet
from tillstream.sources.stores import DocumentCollection, FolderStore, Store
from tillstream.sources.topics import FolderTopic, KafkaTopic, Topic
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming import (
    aggregates,
    backlog,
    ingest,
    prices,
    receipts,
    sessions,
    velocity,
)
from tillstream.streaming.feed import (
    publish_and_ingest,
    publish_synthetic_sales,
    create_recent_sales_generator,
)
from tillstream.streaming.runner import await_termination, stop_on_signals

Arguments = argparse.Namespace

_KAFKA, _MONGODB = "kafka://", "mongodb:"
# The connection string contains a password, so read it from the environment rather than the command line.
_URI_ENV_VAR = "MONGODB_URI"

_LIVE_TABLES = {
    "hourly_revenue": aggregates.hourly_revenue,
    "customer_totals": aggregates.customer_totals,
    "trending_products": aggregates.trending_products,
    "dominant_values": aggregates.dominant_values,
    "customer_sessions": sessions.customer_sessions,
    "velocity_alerts": velocity.velocity_alerts,
    "price_checks": prices.price_checks,
    "receipt_matches": receipts.receipt_matches,
}

_TOPIC_ARG_SPEC = {
    "required": True,
    "help": f"{_KAFKA}HOST:PORT[,HOST:PORT] or a Parquet file or folder of messages",
}
_STORE_ARG_SPEC = {
    "required": True,
    "help": f"{_MONGODB}DATABASE.COLLECTION (on the server in ${_URI_ENV_VAR}) or a folder",
}
_TOPIC_FLAGS = {
    "--topic": {
        "default": DEFAULT_TOPIC,
        "help": "the topic's name (default: %(default)s)",
    },
    "--partitions": {"type": int, "help": "the topic's number of partitions"},
    "--kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a connector option",
    },
}
_FORMAT_FLAG = {
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of a folder of sales",
    }
}
_CHECKPOINT_FLAG = {
    "--checkpoint": {
        "required": True,
        "help": "a durable folder that records the job's progress",
    }
}
_SUBSCRIBE_FLAGS = {"--source": _TOPIC_ARG_SPEC, **_TOPIC_FLAGS}
_INGEST_FLAGS = {**_SUBSCRIBE_FLAGS, "--target": _STORE_ARG_SPEC, **_CHECKPOINT_FLAG}
_ONCE_FLAG = {
    "--once": {
        "action": "store_true",
        "help": "stop when the waiting messages are stored",
    }
}
_LOOKBACK_ARG_SPEC = {
    "type": lambda days: timedelta(days=float(days)),
    "metavar": "DAYS",
    "help": "date sales up to now",
}
_SIZE_FLAGS = {
    "--rows": {"type": int, "required": True, "help": "how many sales to make"},
    "--seed": {"type": int, "default": SalesGenerator.seed},
}
_GENERATOR_FLAGS = {
    **_SIZE_FLAGS,
    "--look-back": _LOOKBACK_ARG_SPEC,
    "--start": {
        "type": datetime.fromisoformat,
        "default": SalesGenerator.start,
        "help": "earliest time of sale",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "default": SalesGenerator.end,
        "help": "latest time of sale",
    },
}
_RESULT_FLAGS = {
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "how many result rows to print",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder instead",
    },
}


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse the topic's messages, add revenue and append them to the store, until stopped."""
    messages = _resolve_topic(args.source, args).stream(spark)
    await_termination(
        ingest.start_ingest(
            messages,
            _resolve_store(args.target, args.format),
            args.checkpoint,
            not args.once,
        )
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume a stopped ingest from the last committed offsets in its progress log."""
    topic = _resolve_topic(args.source, args)
    store = _resolve_store(args.target, args.format)
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(args.progress)
    await_termination(
        ingest.start_resumed_ingest(
            topic, progress, store, args.checkpoint, not args.once
        )
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert sales keyed by message position, so replays are idempotent."""
    messages = _resolve_topic(args.source, args).stream(spark)
    target = _resolve_table(spark, args.target)
    await_termination(
        ingest.start_upsert_ingest(messages, target, args.checkpoint, not args.once)
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Ingest valid sales and quarantine all other messages with a rejection reason."""
    messages = _resolve_topic(args.source, args).stream(spark)
    target = _resolve_table(spark, args.target)
    quarantine = _resolve_table(spark, args.quarantine)
    await_termination(
        ingest.start_validated_ingest(
            messages, target, quarantine, args.checkpoint, not args.once
        )
    )


def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Ingest sales, dropping duplicates but keeping corrections."""
    messages = _resolve_topic(args.source, args).stream(spark)
    table = VersionedTable(spark, args.target)
    await_termination(
        ingest.start_deduplicated_ingest(
            messages, table, args.checkpoint, not args.once
        )
    )


def _live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a result table up to date from the topic, until stopped."""
    inputs = [_resolve_topic(args.source, args).stream(spark)]
    options = {}
    if args.table in ("price_checks", "receipt_matches") and not args.against:
        raise ValueError(f"{args.table} needs --against")
    if args.table == "price_checks":
        inputs.append(
            _resolve_store(args.against, args.format).read(spark, TRANSACTION_SCHEMA)
        )
    if args.table == "receipt_matches":
        inputs.append(stream_parquet(spark, args.against, RECEIPT_SCHEMA))
    if args.table == "velocity_alerts" and args.against:
        options["history"] = _resolve_store(args.against, args.format).read(
            spark, TRANSACTION_SCHEMA
        )
    live_table = _LIVE_TABLES[args.table](*inputs, args.target, **options)
    await_termination(live_table.start(not args.once))
    return live_table.table.read()


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Drain the topic's backlog in micro-batches of bounded size."""
    messages = backlog.read_rate_limited_stream(
        spark, _resolve_topic(args.source, args), args.max_per_batch, args.checkpoint
    )
    batch_log = VersionedTable(spark, f"{args.checkpoint}/batch_log")
    await_termination(
        backlog.start_rate_limited_ingest(
            messages, _resolve_table(spark, args.target), batch_log, args.checkpoint
        )
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite a range of publish dates in a table partitioned by day."""
    topic = _resolve_topic(args.source, args)
    if isinstance(topic, KafkaTopic):
        topic = topic.published_since(args.first_day)
    return backfill(topic.read(spark), args.first_day, args.end_day, args.target)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send sales to the topic as keyed JSON messages."""
    sales = _read_sales(spark, args)
    topic = _resolve_topic(args.target, args)
    receipt_log = args.receipts and _resolve_store(args.receipts, "parquet")
    delivered_count = (
        publish_with_receipts(sales, topic, receipt_log)
        if receipt_log
        else publish(sales, topic)
    )
    print(f"delivered {delivered_count} messages to {args.topic}")
    if receipt_log:
        confirmed, lost, unconfirmed = audit_receipts(
            receipt_log.read(spark, RECEIPT_SCHEMA), topic.read(spark)
        ).first()
        print(f"{confirmed} confirmed, {lost} lost, {unconfirmed} unconfirmed")


def _flow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish sales, ingest the topic, and report the store's revenue per currency and category."""
    topic = _resolve_topic(args.via, args)
    store = _resolve_store(args.target, args.format)
    return publish_ingest_and_report(
        _read_sales(spark, args), topic, store, args.checkpoint
    )


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write deterministic synthetic sales."""
    now = datetime.now(UTC)
    time_range = (
        (args.start, args.end)
        if args.look_back is None
        else (now - args.look_back, now)
    )
    _resolve_store(args.target, args.format).append(
        SalesGenerator(args.seed, *time_range).table(spark, args.rows)
    )


def _feed(spark: SparkSession, args: Arguments) -> None:
    """Publish synthetic sales at a fixed rate, up to a row limit."""
    generator = SalesGenerator(args.seed, args.start, args.end)
    interval = timedelta(seconds=args.interval)
    if args.look_back is not None:
        generator = create_recent_sales_generator(
            spark, args.checkpoint, args.seed, args.look_back
        )
    publish_synthetic_sales(
        spark,
        _resolve_topic(args.target, args),
        args.checkpoint,
        args.rows,
        args.rate,
        generator,
        interval,
    )


def _live_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish recent synthetic sales to the topic and ingest them concurrently."""
    topic = _resolve_topic(args.via, args)
    store = _resolve_store(args.target, args.format)
    interval = timedelta(seconds=args.interval)
    publish_and_ingest(
        spark,
        topic,
        store,
        args.checkpoint,
        args.rows,
        args.rate,
        args.seed,
        args.look_back,
        interval,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a document table into fewer files sorted by sale time."""
    files_before, files_after = compact_by_sale_time(
        VersionedTable(spark, args.target), args.file_rows
    )
    print(f"compacted {files_before} files into {files_after}")


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the stored documents to a columnar table partitioned by month."""
    return export_by_month(
        _resolve_store(args.source, args.format), VersionedTable(spark, args.target)
    )


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a dashboard's queries over the stored sales."""
    saved_questions = args.questions and dashboard.questions_from_json(
        args.questions.read_text(encoding="utf-8")
    )
    cards = dashboard.compute_dashboard(
        _read_sales(spark, args),
        dashboard.SALES_OVERVIEW if saved_questions is None else saved_questions,
    )
    return cards.orderBy("question", "currency", "position", "label", "series")


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the stored sales, exposed as the `sales` view."""
    return dashboard.run_sales_query(
        _read_sales(spark, args), args.statement, _parse_key_values(args.parameter)
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    query = get_named_queries()[args.query]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.query} keeps no tables, so it takes no --output; use --save for its result"
        )
    return (
        query(spark, args.data, args.output) if args.output else query(spark, args.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Publish, ingest and analyse sales with Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        job: Callable[[SparkSession, Arguments], DataFrame | None],
        *flag_sets: dict,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flags in flag_sets:
            for flag, arg_spec in flags.items():
                subparser.add_argument(flag, **arg_spec)

    def required_arg(arg_type: Callable, help_text: str) -> dict:
        return {"type": arg_type, "required": True, "help": help_text}

    sales_flags = {"--source": _STORE_ARG_SPEC, **_FORMAT_FLAG}
    date_range_flags = {
        "--first-day": required_arg(date.fromisoformat, "the first UTC day to reload"),
        "--end-day": required_arg(date.fromisoformat, "the day after the last"),
    }
    rate_flags = {
        "--rate": required_arg(int, "sales per micro-batch"),
        "--interval": {
            "type": float,
            "default": 1.0,
            "help": "seconds per micro-batch",
        },
    }
    query_flags = {
        "query": {
            "choices": list(get_named_queries()),
            "metavar": "QUERY",
            "help": "one of those that `list` shows",
        },
        "--data": required_arg(str, "the folder with the input tables"),
        "--output": {
            "help": "where the query keeps its tables and checkpoints between runs"
        },
    }
    live_flags = {
        "table": {"choices": list(_LIVE_TABLES)},
        "--against": {
            "help": "stored sales for price_checks and velocity_alerts, or receipts for receipt_matches"
        },
    }
    parameter_arg_spec = {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "fills the marker :NAME",
    }
    table_flag = {"--target": required_arg(str, "the table's folder")}

    add_command("ingest", _ingest, _INGEST_FLAGS, _FORMAT_FLAG, _ONCE_FLAG)
    add_command(
        "resume",
        _resume,
        _INGEST_FLAGS,
        _FORMAT_FLAG,
        _ONCE_FLAG,
        {"--progress": required_arg(str, "the log")},
    )
    add_command("upsert", _upsert, _INGEST_FLAGS, _ONCE_FLAG)
    add_command(
        "validate",
        _validate,
        _INGEST_FLAGS,
        _ONCE_FLAG,
        {"--quarantine": _STORE_ARG_SPEC},
    )
    add_command(
        "catch-up",
        _catch_up,
        _INGEST_FLAGS,
        {"--max-per-batch": required_arg(int, "messages per micro-batch")},
    )
    add_command(
        "deduplicate",
        _deduplicate,
        _SUBSCRIBE_FLAGS,
        table_flag,
        _CHECKPOINT_FLAG,
        _ONCE_FLAG,
    )
    add_command(
        "live",
        _live,
        live_flags,
        _SUBSCRIBE_FLAGS,
        table_flag,
        _FORMAT_FLAG,
        _ONCE_FLAG,
        _RESULT_FLAGS,
    )
    add_command(
        "backfill",
        _backfill,
        _SUBSCRIBE_FLAGS,
        date_range_flags,
        table_flag,
        _RESULT_FLAGS,
    )
    add_command(
        "publish",
        _publish,
        sales_flags,
        {"--target": _TOPIC_ARG_SPEC, "--receipts": {"help": "a log to keep"}},
        _TOPIC_FLAGS,
    )
    add_command(
        "flow",
        _flow,
        sales_flags,
        {"--via": _TOPIC_ARG_SPEC, "--target": _STORE_ARG_SPEC},
        _TOPIC_FLAGS,
        _CHECKPOINT_FLAG,
        _RESULT_FLAGS,
    )
    add_command(
        "generate",
        _generate,
        _GENERATOR_FLAGS,
        {"--target": _STORE_ARG_SPEC},
        _FORMAT_FLAG,
    )
    add_command(
        "feed",
        _feed,
        _GENERATOR_FLAGS,
        rate_flags,
        {"--target": _TOPIC_ARG_SPEC},
        _TOPIC_FLAGS,
        _CHECKPOINT_FLAG,
    )
    live_feed_flags = {
        "--look-back": {**_LOOKBACK_ARG_SPEC, "default": LOOKBACK},
        "--via": _TOPIC_ARG_SPEC,
        "--target": _STORE_ARG_SPEC,
    }
    add_command(
        "live-feed",
        _live_feed,
        _SIZE_FLAGS,
        rate_flags,
        live_feed_flags,
        _FORMAT_FLAG,
        _TOPIC_FLAGS,
        _CHECKPOINT_FLAG,
    )
    add_command(
        "compact",
        _compact,
        table_flag,
        {"--file-rows": required_arg(int, "about how many rows a file should hold")},
    )
    add_command("export", _export, sales_flags, table_flag, _RESULT_FLAGS)
    add_command(
        "dashboard",
        _dashboard,
        sales_flags,
        {"--questions": {"type": Path, "help": "a JSON file"}},
        _RESULT_FLAGS,
    )
    add_command(
        "sql",
        _sql,
        {"statement": {}, "--parameter": parameter_arg_spec},
        sales_flags,
        _RESULT_FLAGS,
    )
    add_command("run", _run, query_flags, _RESULT_FLAGS)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = spark or build_session(args.master, _parse_key_values(args.conf))
        if "once" in args and not args.once:
            stop_on_signals(spark)
        result = args.job(spark, args)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=40)


def _parse_key_values(assignments: Sequence[str]) -> dict[str, str]:
    if not all("=" in assignment for assignment in assignments):
        raise ValueError("settings, options and parameters are written as KEY=VALUE")
    return dict(assignment.split("=", 1) for assignment in assignments)


def _resolve_topic(location: str, args: Arguments) -> Topic:
    if location.startswith(_KAFKA):
        return KafkaTopic(
            location.removeprefix(_KAFKA),
            args.topic,
            _parse_key_values(args.kafka_option),
            args.partitions,
        )
    return FolderTopic(location, args.topic, args.partitions or FolderTopic.partitions)


def _resolve_collection(location: str) -> DocumentCollection:
    database, _, collection = location.removeprefix(_MONGODB).partition(".")
    if not collection or "/" in database or _URI_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a collection as {_MONGODB}DATABASE.COLLECTION, and its server in ${_URI_ENV_VAR}"
        )
    return DocumentCollection(os.environ[_URI_ENV_VAR], database, collection)


def _resolve_store(location: str, file_format: str) -> Store:
    return (
        _resolve_collection(location)
        if location.startswith(_MONGODB)
        else FolderStore(location, file_format)
    )


def _resolve_table(spark: SparkSession, location: str) -> ingest.BatchTarget:
    return (
        _resolve_collection(location)
        if location.startswith(_MONGODB)
        else VersionedTable(spark, location)
    )


def _read_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    return _resolve_store(args.source, args.format).read(spark, TRANSACTION_SCHEMA)
