"""Ingest log folders, chart requests against responses, and run streams and reports."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import datetime, timedelta
from inspect import getdoc
from os.path import abspath, isfile

from pyspark.sql import DataFrame, SparkSession

from logtimeline.functions.clock import wall_clock
from logtimeline.functions.file_names import LOG_PATTERN
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.months import month_names
from logtimeline.operators.filters import LEVEL_MODES, RETENTION_DAYS
from logtimeline.operators.log_files import FILES_PER_RUN
from logtimeline.operators.messages import decode_messages, rename_topics, select_topics
from logtimeline.plans.follow import LogTailer
from logtimeline.plans.ingest import ingest_logs
from logtimeline.plans.inspection import preview_topics
from logtimeline.plans.maintenance import maintain_store
from logtimeline.plans.timeline import (
    DEFAULT_PRESET,
    PRESETS,
    request_response_timeline,
)
from logtimeline.queries.catalog import all_queries
from logtimeline.session import build_session
from logtimeline.sources.kafka import TIME_SOURCES, is_kafka
from logtimeline.sources.log_folders import open_log_folders, route_table
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import read_topic, read_topic_stream
from logtimeline.streaming.alerts import FailureAlertsJob
from logtimeline.streaming.clients import LastSeenJob
from logtimeline.streaming.counts import ChartFeedJob, CountsJob
from logtimeline.streaming.error_links import ErrorLinksJob
from logtimeline.streaming.failure_rate import FailureRateJob
from logtimeline.streaming.job import StreamJob
from logtimeline.streaming.mirror import DropRedeliveriesJob, MirrorJob
from logtimeline.streaming.sessions import UserSessionsJob

JOBS = {
    "counts": CountsJob,
    "chart": ChartFeedJob,
    "failure-rate": FailureRateJob,
    "alerts": FailureAlertsJob,
    "error-links": ErrorLinksJob,
    "sessions": UserSessionsJob,
    "last-seen": LastSeenJob,
    "mirror": MirrorJob,
    "drop-redeliveries": DropRedeliveriesJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its result or write it as Parquet."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {getdoc(query).splitlines()[0]}")
        return
    spark = build_session(options.master, {"spark.ui.showConsoleProgress": "false"})
    try:
        result = options.run(spark, options)
    except (FileNotFoundError, NotADirectoryError, LookupError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.orderBy(result.columns[:3]).show(options.rows, truncate=False)


def _open_log_source(spark: SparkSession, options: Namespace) -> LogSource:
    routes = {
        path if "://" in path else abspath(path): topic
        for path, topic in options.routes
    }
    return open_log_folders(
        route_table(spark, routes, options.zone, options.months), options.files
    )


def _run_follow(spark: SparkSession, options: Namespace) -> DataFrame:
    return LogTailer(spark, options.into).run(_open_log_source(spark, options))


def _run_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    return ingest_logs(
        spark,
        _open_log_source(spark, options),
        options.into,
        files_per_run=None if options.all_files else FILES_PER_RUN,
        idle_mark=options.as_of if options.move_idle_marks else None,
        forward_to=options.forward_to,
    )


def _load_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    messages = read_topic(spark, options.location, options.topics, options.time_from)
    return rename_topics(messages, dict(options.alias))


def _run_timeline(spark: SparkSession, options: Namespace) -> DataFrame:
    return request_response_timeline(
        _load_messages(spark, options),
        options.as_of,
        options.rule,
        options.preset,
        options.level_mode,
    )


def _run_inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    return preview_topics(
        _load_messages(spark, options), n=options.count, rule=options.rule
    )


def _run_dump(spark: SparkSession, options: Namespace) -> DataFrame:
    return decode_messages(_load_messages(spark, options))


def _run_maintain(spark: SparkSession, options: Namespace) -> DataFrame:
    store = TopicStore(spark, options.store)
    if not store.version():
        raise FileNotFoundError(f"No topic store at {options.store}")
    report = maintain_store(store, options.as_of, options.days)
    print(
        f"{report.freed_bytes} bytes freed, {report.waiting_bytes} bytes awaiting removal"
    )
    for folder in store.removable_folders():
        print(f"obsolete: {options.store}/{folder}")
    return report.partitions


def _create_job(spark: SparkSession, options: Namespace, **counting) -> StreamJob:
    job_cls = JOBS[options.job]
    return job_cls(
        spark, options.folder, **(counting if issubclass(job_cls, CountsJob) else {})
    )


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.job == "counts":
        # Anchor the retention window at startup time. The chart job handles this internally.
        options.as_of = options.as_of or wall_clock()
    count_options = ("as_of", "rule", "level_mode", "lateness")
    job = _create_job(
        spark, options, **{name: getattr(options, name) for name in count_options}
    )

    def run_job(messages: DataFrame) -> None:
        job.start(
            rename_topics(messages, dict(options.alias)), options.every
        ).awaitTermination()

    location = options.location
    topics = options.topics
    if options.every is None and not is_kafka(location):
        with TopicStore(spark, location).reading(job.checkpoint) as messages:
            run_job(select_topics(messages, topics))
    else:
        run_job(
            read_topic_stream(
                spark, location, topics, options.time_from, job.checkpoint
            )
        )
    return job.result()


def _run_show(spark: SparkSession, options: Namespace) -> DataFrame:
    return _create_job(spark, options, as_of=options.as_of).result()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    queries = all_queries()
    if options.name not in queries:
        raise LookupError(
            f"Unknown query {options.name!r}; the command `list` names them all"
        )
    return queries[options.name](spark, options.archive)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtimeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = wall_clock()

    common_args = ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="the Spark master, if spark-submit names none"
    )
    common_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common_args.add_argument(
        "--rows", type=int, default=100, help="how many rows to show otherwise"
    )
    folder_args = ArgumentParser(add_help=False)
    folder_args.add_argument(
        "routes", type=_parse_pair, nargs="+", metavar="FOLDER=TOPIC"
    )
    folder_args.add_argument(
        "--into", required=True, help="where to keep topics and progress"
    )
    folder_args.add_argument(
        "--zone", default="UTC", help="the zone of lines without an offset"
    )
    folder_args.add_argument(
        "--files", default=LOG_PATTERN, help="a shell pattern for the file names"
    )
    topic_args = ArgumentParser(add_help=False)
    topic_args.add_argument(
        "location", help="a topic store's folder, or kafka://host:port"
    )
    topic_args.add_argument(
        "--topics", help="comma-separated names; all topics by default"
    )
    topic_args.add_argument(
        "--alias", type=_parse_pair, action="append", default=[], metavar="TOPIC=NAME"
    )
    topic_args.add_argument(
        "--time-from", choices=TIME_SOURCES, default="header", help="for Kafka"
    )
    rule_args = ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--rule", type=_load_level_rule, default=DEFAULT_RULE, metavar="TOML"
    )
    count_args = ArgumentParser(add_help=False, parents=[topic_args, rule_args])
    count_args.add_argument("--level-mode", choices=LEVEL_MODES, default="exclude")

    def add_command(
        name: str, handler, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, common_args]
        )
        subparser.set_defaults(run=handler)
        return subparser

    follow = add_command(
        "follow", _run_follow, "publish the lines that were not read yet", folder_args
    )
    follow.add_argument(
        "--months",
        type=_validate_month_language,
        default="en",
        help="en, de, pt, or twelve names",
    )
    ingest = add_command(
        "ingest", _run_ingest, "publish the lines after each folder's mark", folder_args
    )
    ingest.add_argument("--all-files", action="store_true", help="read every rotation")
    ingest.add_argument(
        "--move-idle-marks", action="store_true", help="to the present time"
    )
    ingest.add_argument(
        "--forward-to", help="also send the messages to kafka://host:port"
    )
    ingest.set_defaults(as_of=now, months="en")

    timeline = add_command(
        "timeline", _run_timeline, "chart requests against responses", count_args
    )
    timeline.add_argument("--preset", choices=PRESETS, default=DEFAULT_PRESET)
    timeline.add_argument("--as-of", type=datetime.fromisoformat, default=now)

    inspect = add_command(
        "inspect",
        _run_inspect,
        "preview each topic's first messages",
        topic_args,
        rule_args,
    )
    inspect.add_argument("--count", type=int, default=3, help="messages per topic")
    add_command("dump", _run_dump, "read whole topics as log events", topic_args)

    maintain = add_command(
        "maintain", _run_maintain, "compact a topic store and expire its old messages"
    )
    maintain.add_argument("store")
    maintain.add_argument("--days", type=int, default=RETENTION_DAYS)
    maintain.add_argument("--as-of", type=datetime.fromisoformat, default=now)

    stream = add_command("stream", _run_stream, "run a streaming job", count_args)
    show = add_command("show", _run_show, "read what a streaming job has produced")
    for subparser in (stream, show):
        subparser.add_argument("job", choices=JOBS)
        subparser.add_argument(
            "folder", help="where the job keeps its progress and tables"
        )
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="a fixed clock for counts"
        )
    stream.add_argument(
        "--every",
        type=_parse_seconds,
        help="keep running, with these seconds per batch",
    )
    stream.add_argument(
        "--lateness", type=_parse_seconds, help="close minutes after so many seconds"
    )

    query = add_command("query", _run_query, "run a ready-made query on a log archive")
    query.add_argument("name")
    query.add_argument("archive")
    subparsers.add_parser("list", help="name the ready-made queries")
    return parser


def _parse_pair(text: str) -> tuple[str, str]:
    key, _, value = text.rpartition("=")
    if not key or not value:
        raise ArgumentTypeError(f"expected two names joined by '=', not {text!r}")
    return key, value


def _load_level_rule(path: str) -> LevelRule:
    if not isfile(path):
        raise ArgumentTypeError(f"no such file: {path}")
    return LevelRule.from_toml(path)


def _validate_month_language(language: str) -> str:
    try:
        month_names(language)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return language


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
