"""Command-line interface: ``python -m faultlens COMMAND``."""

import argparse
import logging
import signal
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from faultlens import rule
from faultlens.jobs import alerting, ingest, knowledge_base, metric_tables
from faultlens.models.served import get_configured_embedder, get_configured_writer
from faultlens.operators import dashboard
from faultlens.operators.chunking import DEFAULT_CHUNKER, Chunker
from faultlens.operators.messages import encode_events
from faultlens.session import build_session
from faultlens.sources.database import get_configured_database
from faultlens.sources.inputs import STORED_DIMENSIONS, read_table
from faultlens.sources.knowledge import KnowledgeBase
from faultlens.sources.replay import Replay
from faultlens.sources.tables import Location, alerts_table, metrics_table
from faultlens.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from faultlens.streaming.monitor import MonitorSettings, run_monitor
from faultlens.streaming.runtime import StreamRun


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a stream of log messages; store running metrics and explained alerts."""
    settings = MonitorSettings(
        metrics=_resolve_location(spark, args.metrics),
        alerts=_resolve_location(spark, args.alerts),
        knowledge_base=args.knowledge_base,
        collection=args.collection,
        stream_id=args.stream_id,
        rule=_build_alert_rule(args),
        metrics_window=None if args.exact_timestamps else args.window,
        lateness=args.lateness,
        per_delivery=args.per_delivery,
        embedder=get_configured_embedder(spark),
        writer=get_configured_writer(spark),
    )
    stream_run = StreamRun(
        spark, args.checkpoints, None if args.catch_up or args.replay else args.interval
    )
    if not args.replay:
        topic = _build_topic(args, args.starting_offsets, args.max_per_delivery)
        run_monitor(topic, settings, stream_run)
        return
    messages_df = read_table(spark, args.replay, "log_messages")
    with Replay(messages_df, "received_at") as replay:
        replay.deliver()
        run_monitor(replay, settings, stream_run)


def build_knowledge_base(spark: SparkSession, args: argparse.Namespace) -> None:
    """Chunk and embed a folder of runbooks, replacing one collection."""
    kb = KnowledgeBase(spark, args.knowledge_base)
    chunker = Chunker(args.chunk_size, args.chunk_overlap)
    knowledge_base.load_folder(
        kb, args.runbooks, get_configured_embedder(spark), chunker, args.collection
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a table of log events to a topic as JSON messages."""
    _build_topic(args).publish(
        encode_events(read_table(spark, args.events, "service_logs"))
    )


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the recent events per status and the newest alerts."""
    as_of = args.as_of or datetime.now(UTC)
    metrics_df = metrics_table(
        spark, _resolve_location(spark, args.metrics)
    ).read_since((as_of - args.lookback).date())
    recent_df = dashboard.recent_metrics(metrics_df, as_of, args.lookback)
    dashboard.status_series(recent_df).orderBy("window_start", "stream_id").show(
        args.lines
    )
    alerts = alerts_table(spark, _resolve_location(spark, args.alerts))
    latest_alerts_df = alerts.newest(
        "created_at", ["alert_id", "stream_id"], dashboard.ALERTS_SHOWN
    )
    for alert in dashboard.latest_alerts(latest_alerts_df).collect():
        print(
            f"Alert at {alert.time_label} UTC\n{alert.insight_text or 'The model gave no explanation.'}\n"
        )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count and detect over archived JSON-lines logs, rebuilding the days that they touch."""
    ingest.backfill(
        spark,
        args.archive,
        args.counts,
        args.incidents,
        args.undated,
        _build_alert_rule(args),
    )


def add_outages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write up recorded outages from their logs, and add them to the knowledge base."""
    knowledge_base.add_postmortems(
        KnowledgeBase(spark, args.knowledge_base),
        read_table(spark, args.tickets, "outage_tickets"),
        read_table(spark, args.events, "service_logs"),
        get_configured_embedder(spark),
        collection=args.collection,
    )


def explain_errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Explain error messages, given here or as a table of requests, from the knowledge base."""
    if args.requests:
        requests_df = read_table(spark, args.requests, "explain_requests")
    else:
        now = F.lit(datetime.now(UTC))
        values = F.unix_micros(now), now, F.lit(args.collection), F.lit(args.message)
        column_names = "request_id", "raised_at", "collection_name", "messages"
        requests_df = spark.range(1).select(*values).toDF(*column_names)
    alerting.explain_error_text(
        requests_df,
        KnowledgeBase(spark, args.knowledge_base),
        alerts_table(spark, _resolve_location(spark, args.alerts)),
        get_configured_embedder(spark),
        get_configured_writer(spark),
        args.stream_id,
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Explain requests that bring their own search vectors, from chunks that were embedded elsewhere."""
    alerting.explain_requests(
        read_table(spark, args.requests, "explain_requests"),
        read_table(spark, args.chunks, "chunk_vectors"),
        args.dimensions,
        alerting.request_alerts_table(spark, args.alerts),
        get_configured_writer(spark),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the monitor's running counts into a table that holds only the current ones."""
    target_table = metric_tables.current_counts_table(spark, args.current)
    metric_tables.compact_into(
        target_table,
        metrics_table(spark, _resolve_location(spark, args.metrics)).read(),
    )


def _build_alert_rule(args: argparse.Namespace) -> rule.AlertRule:
    return rule.AlertRule(args.rate_threshold, args.count_threshold, window=args.window)


def _resolve_location(spark: SparkSession, text: str) -> Location:
    return get_configured_database(spark, text) if text.startswith("jdbc:") else text


def _build_topic(
    args: argparse.Namespace, starting_offsets: str = "latest", limit: int | None = None
) -> Topic:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, starting_offsets, limit)
    return FolderTopic(args.folder, limit)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_topic_args(
    subparser: argparse.ArgumentParser, *, replayable: bool = False
) -> None:
    topic_group = subparser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument("--brokers", help="Kafka bootstrap servers")
    topic_group.add_argument(
        "--folder", help="a folder of JSON lines that serves as the topic"
    )
    if replayable:
        topic_group.add_argument(
            "--replay", help="a Parquet table of stored messages; needs new checkpoints"
        )
    subparser.add_argument("--topic", default=DEFAULT_TOPIC, help="the Kafka topic")


def _add_rule_args(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--rate-threshold", type=float, default=rule.DEFAULT_RULE.rate_threshold
    )
    subparser.add_argument(
        "--count-threshold", type=int, default=rule.DEFAULT_RULE.count_threshold
    )
    subparser.add_argument(
        "--window", type=seconds, default=rule.WINDOW, metavar="SECONDS"
    )


def _add_monitor_table_args(subparser: argparse.ArgumentParser) -> None:
    for flag in ("--metrics", "--alerts"):
        subparser.add_argument(flag, required=True, help="a folder or a JDBC URL")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultlens")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job, *path_flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    subparser = add_command("monitor", monitor, "--checkpoints")
    _add_topic_args(subparser, replayable=True)
    _add_monitor_table_args(subparser)
    _add_rule_args(subparser)
    subparser.add_argument("--knowledge-base", metavar="PATH")
    subparser.add_argument("--collection", default=rule.DEFAULT_COLLECTION)
    subparser.add_argument(
        "--stream-id", type=int, default=0, help="stored with every metric and alert"
    )
    subparser.add_argument(
        "--starting-offsets", default="latest", help="where a new checkpoint starts"
    )
    subparser.add_argument(
        "--max-per-delivery", type=int, help="Kafka messages, or files, per delivery"
    )
    subparser.add_argument(
        "--interval", type=seconds, default=rule.WINDOW, metavar="SECONDS"
    )
    subparser.add_argument(
        "--lateness", type=seconds, default=rule.ALLOWED_LATENESS, metavar="SECONDS"
    )
    subparser.add_argument(
        "--exact-timestamps", action="store_true", help="count per timestamp"
    )
    subparser.add_argument(
        "--per-delivery", action="store_true", help="judge each delivery as a whole"
    )
    subparser.add_argument(
        "--catch-up", action="store_true", help="stop when all input is read"
    )

    subparser = add_command(
        "build-knowledge-base", build_knowledge_base, "--runbooks", "--knowledge-base"
    )
    subparser.add_argument("--collection", default=rule.DEFAULT_COLLECTION)
    subparser.add_argument("--chunk-size", type=int, default=DEFAULT_CHUNKER.size)
    subparser.add_argument("--chunk-overlap", type=int, default=DEFAULT_CHUNKER.overlap)

    _add_topic_args(add_command("publish", publish, "--events"))

    subparser = add_command("dashboard", show_dashboard)
    _add_monitor_table_args(subparser)
    subparser.add_argument(
        "--as-of", type=instant, help="an ISO-8601 time; the default is now"
    )
    subparser.add_argument(
        "--lookback", type=seconds, default=rule.LOOKBACK, metavar="SECONDS"
    )
    subparser.add_argument(
        "--lines", type=int, default=50, help="how many lines of metrics to print"
    )

    _add_rule_args(
        add_command(
            "backfill", backfill, "--archive", "--counts", "--incidents", "--undated"
        )
    )

    subparser = add_command(
        "add-outages", add_outages, "--tickets", "--events", "--knowledge-base"
    )
    subparser.add_argument("--collection", default=rule.DEFAULT_COLLECTION)

    subparser = add_command("explain-errors", explain_errors, "--knowledge-base")
    input_group = subparser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--message", action="append", help="an error message; may be repeated"
    )
    input_group.add_argument(
        "--requests", metavar="PATH", help="a Parquet table of requests"
    )
    subparser.add_argument("--alerts", required=True, help="a folder or a JDBC URL")
    subparser.add_argument(
        "--collection",
        default=rule.DEFAULT_COLLECTION,
        help="where --message is looked up",
    )
    subparser.add_argument(
        "--stream-id",
        type=int,
        default=alerting.NO_STREAM,
        help="stored with every alert",
    )

    subparser = add_command("explain", explain, "--requests", "--chunks", "--alerts")
    subparser.add_argument("--dimensions", type=int, default=STORED_DIMENSIONS)

    subparser = add_command("compact", compact, "--current")
    subparser.add_argument("--metrics", required=True, help="a folder or a JDBC URL")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("faultlens").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    # Every job is safe to rerun, so Ctrl-C can terminate the process immediately.
    signal.signal(signal.SIGINT, signal.SIG_DFL)
    args.job(spark, args)
