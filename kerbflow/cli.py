"""Command-line interface with one subcommand per independently deployed job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import EMERGENCY, FEEDS, GPS, VEHICLE, WEATHER, Feed
from kerbflow.functions.geo import DESTINATION, Point
from kerbflow.maintenance import catalog, dated
from kerbflow.maintenance.bulk_load import load_tick_log
from kerbflow.plans.index import all_plans
from kerbflow.session import ObjectStore, build_session
from kerbflow.sources.lake import Lake
from kerbflow.sources.tables import TICK_LOG_SCHEMA
from kerbflow.sources.topics import KafkaTopics, TopicLog, Topics
from kerbflow.sources.versioned import VersionedTable
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming import (
    episodes,
    heavy_hitters,
    landing,
    matching,
    publishing,
    replication,
    upserts,
    windows,
)

Arguments = argparse.Namespace

# Read secrets from environment variables, because arguments are visible in process lists and Spark logs.
ACCESS_KEY_ENV_VAR = "KERBFLOW_STORE_ACCESS_KEY"
SECRET_KEY_ENV_VAR = "KERBFLOW_STORE_SECRET_KEY"
USER_ENV_VAR = "KERBFLOW_WAREHOUSE_USER"
PASSWORD_ENV_VAR = "KERBFLOW_WAREHOUSE_PASSWORD"

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Live tables and their source feeds. An empty list means the table consumes the envelopes of all five feeds.
_LIVE_TABLES = {
    "air-quality-alerts": (windows.AirQualityAlerts, [WEATHER]),
    "arrival-events": (episodes.ArrivalEvents, [VEHICLE]),
    "chatty-devices": (heavy_hitters.ChattyDevices, []),
    "device-sessions": (upserts.DeviceSessions, []),
    "distinct-gps": (matching.DistinctRecords, [GPS]),
    "incident-board": (upserts.IncidentBoard, [EMERGENCY]),
    "latest-positions": (upserts.LatestPositions, [VEHICLE]),
    "speed-windows": (windows.SpeedWindows, [GPS]),
    "speeding-episodes": (episodes.SpeedingEpisodes, [GPS]),
    "vehicle-gps": (matching.VehicleGpsJoin, [VEHICLE, GPS]),
    "vehicle-history": (episodes.VehicleHistory, [VEHICLE]),
}


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest the feeds' topics into the lake."""
    job = (
        landing.ingest_with_quarantine if arguments.quarantine else landing.ingest_feeds
    )
    source = _build_topics(spark, arguments)
    lake = _build_lake(spark, arguments)
    job(
        source,
        lake,
        _get_selected_feeds(arguments),
        by_date=arguments.by_date,
        interval=arguments.interval,
    )


def archive(spark: SparkSession, arguments: Arguments) -> None:
    """Archive raw messages from all topics in the lake."""
    landing.archive_messages(
        _build_topics(spark, arguments),
        _build_lake(spark, arguments),
        interval=arguments.interval,
    )


def replicate(spark: SparkSession, arguments: Arguments) -> None:
    """Stream the lake's datasets into warehouse tables."""
    user = os.environ.get(USER_ENV_VAR)
    password = os.environ.get(PASSWORD_ENV_VAR)
    lake = _build_lake(spark, arguments)
    warehouse = Warehouse(spark, arguments.url, user, password, arguments.connections)
    replication.replicate_feeds(
        lake,
        warehouse,
        arguments.checkpoints or lake.checkpoint("warehouse"),
        _get_selected_feeds(arguments),
        exactly_once=not arguments.at_least_once,
        interval=arguments.interval,
    )


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish a tick log's journeys, up to their arrival, to the feeds' topics."""
    tick_log = spark.read.schema(TICK_LOG_SCHEMA).parquet(arguments.ticks)
    publishing.publish_ticks(
        tick_log,
        _build_topics(spark, arguments),
        Point(*arguments.destination),
        _get_selected_feeds(arguments),
    )


def replay(spark: SparkSession, arguments: Arguments) -> None:
    """Replay the lake's datasets to their topics."""
    lake = _build_lake(spark, arguments)
    transport = _build_topics(spark, arguments)
    checkpoints = arguments.checkpoints or lake.checkpoint("replay")
    publishing.replay_feeds(
        lake,
        transport,
        checkpoints,
        _get_selected_feeds(arguments),
        interval=arguments.interval,
    )


def follow(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update a live table from its source topics."""
    table_cls, source_feeds = _LIVE_TABLES[arguments.table]
    options = {
        name: value
        for name in ("period_s", "most_ahead_s")
        if (value := getattr(arguments, name)) is not None
    }
    if not options.keys() <= inspect.signature(table_cls).parameters.keys():
        raise SystemExit(f"{arguments.table} does not take that option")
    table = table_cls(spark, arguments.output, **options)
    source = _build_topics(spark, arguments)
    feeds = _apply_topic_overrides(source_feeds or FEEDS, arguments)
    if arguments.fill_from:
        if not hasattr(table, "fill"):
            raise SystemExit(f"{arguments.table} cannot be filled from a lake")
        table.fill(Lake(spark, arguments.fill_from).read(feeds[0]))
    metadata_columns = ["broker_time"] if "most_ahead_s" in options else []
    streams = (
        [source.stream_records(feed, metadata_columns) for feed in feeds]
        if source_feeds
        else [source.stream_envelopes(feeds)]
    )
    table.follow(*streams, interval=arguments.interval)


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Bulk-load a tick log into a new lake."""
    load_tick_log(
        spark.read.schema(TICK_LOG_SCHEMA).parquet(arguments.ticks),
        _build_lake(spark, arguments),
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the lake's datasets into date-partitioned tables in the target lake."""
    source = _build_lake(spark, arguments)
    target = Lake(spark, arguments.target)
    _write_or_show(
        dated.compact_feeds(source, target, file_bytes=arguments.file_megabytes << 20),
        arguments,
    )


def backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild one date partition of a compacted lake from the topics."""
    source = _build_topics(spark, arguments)
    lake = _build_lake(spark, arguments)
    for feed in _get_selected_feeds(arguments):
        dated.overwrite_date_partition(
            lake.dated_table(feed.name), source.read_records(feed), arguments.day
        )


def crawl(spark: SparkSession, arguments: Arguments) -> None:
    """Write the lake's catalog, and print a warehouse DDL statement for each dataset."""
    table = VersionedTable(spark, arguments.catalog)
    catalog.crawl(_build_lake(spark, arguments), table)
    if arguments.database:
        catalog.register_tables(_build_lake(spark, arguments), arguments.database)
    print(*catalog.create_statements(table.read()).values(), sep="\n")


def unused(spark: SparkSession, arguments: Arguments) -> None:
    """List a versioned table's stale folders from earlier runs that readers no longer need."""
    for folder in VersionedTable.open(spark, arguments.table).unused_folders():
        print(folder)


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL statement over the lake's datasets."""
    _write_or_show(
        _build_lake(spark, arguments).sql(
            arguments.statement, _get_selected_feeds(arguments)
        ),
        arguments,
    )


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made plan over a folder of tables."""
    _write_or_show(all_plans()[arguments.plan](spark, arguments.tables), arguments)


def _build_lake(spark: SparkSession, arguments: Arguments) -> Lake:
    return Lake(spark, arguments.lake, files_per_batch=arguments.files_per_batch)


def _build_topics(spark: SparkSession, arguments: Arguments) -> Topics:
    if arguments.message_log:
        partitions = arguments.partitions or TopicLog.partitions
        return TopicLog(
            spark, arguments.message_log, partitions, arguments.files_per_batch
        )
    lines = (
        arguments.kafka_options.read_text().splitlines()
        if arguments.kafka_options
        else []
    )
    options = dict(
        _parse_key_value(line)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return KafkaTopics(
        spark,
        arguments.kafka,
        arguments.partitions,
        arguments.messages_per_batch,
        options,
    )


def _get_selected_feeds(arguments: Arguments) -> list[Feed]:
    feeds = _apply_topic_overrides(
        [_FEEDS_BY_NAME[name] for name in arguments.feeds], arguments
    )
    return (
        [feed.in_legacy_layout() for feed in feeds]
        if arguments.legacy_layout
        else feeds
    )


def _apply_topic_overrides(feeds: Sequence[Feed], arguments: Arguments) -> list[Feed]:
    overrides = dict(arguments.topic or ())
    return [feed.on_topic(overrides.get(feed.name, feed.topic)) for feed in feeds]


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name.strip(), value.strip()


def _feed_topic(text: str) -> tuple[str, str]:
    feed, topic = _parse_key_value(text)
    if feed not in _FEEDS_BY_NAME or not topic:
        raise argparse.ArgumentTypeError(
            f"expected FEED=TOPIC with one of {', '.join(_FEEDS_BY_NAME)}"
        )
    return feed, topic


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake",
        required=True,
        metavar="ROOT",
        help="the folder above data/ and checkpoints/",
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument("--kafka", metavar="SERVERS", help="the brokers' addresses")
    transport.add_argument(
        "--message-log", metavar="PATH", help="messages kept as Parquet"
    )
    parser.add_argument(
        "--kafka-options",
        type=Path,
        metavar="FILE",
        help="connector options, one NAME=VALUE a line",
    )
    parser.add_argument(
        "--topic",
        type=_feed_topic,
        action="append",
        metavar="FEED=TOPIC",
        help="rename a topic",
    )
    parser.add_argument(
        "--partitions", type=int, metavar="N", help="partitions per topic to publish to"
    )


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feeds",
        nargs="+",
        choices=_FEEDS_BY_NAME,
        default=list(_FEEDS_BY_NAME),
        metavar="FEED",
    )


def _layout_options(parser: argparse.ArgumentParser) -> None:
    _feed_options(parser)
    parser.add_argument(
        "--legacy-layout",
        action="store_true",
        help="columns named as on the wire, integer humidity",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help='keep running, a batch every "30 seconds"; default: catch up and stop',
    )
    parser.add_argument(
        "--messages-per-batch", type=int, metavar="N", help="limit a batch from Kafka"
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="limit a batch from files"
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to a new Parquet dataset",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to print without --output",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Ingest, replicate and analyse city telemetry."
    )
    parser.add_argument(
        "--store-endpoint",
        metavar="URL",
        help="an S3-compatible store for s3a:// paths",
    )
    parser.set_defaults(
        files_per_batch=None,
        messages_per_batch=None,
        topic=None,
        legacy_layout=False,
        job=None,
    )
    parser.set_defaults(database=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        job: Callable[[SparkSession, Arguments], None], *option_sets
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    command = add_command(
        ingest, _topic_options, _lake_options, _layout_options, _stream_options
    )
    command.add_argument(
        "--by-date", action="store_true", help="one folder per event date"
    )
    command.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside messages without id, device or time",
    )

    add_command(archive, _topic_options, _lake_options, _stream_options)

    command = add_command(replicate, _lake_options, _layout_options, _stream_options)
    command.add_argument("--url", required=True, help="the warehouse's JDBC address")
    command.add_argument(
        "--checkpoints",
        metavar="PATH",
        help="default: checkpoints/warehouse in the lake",
    )
    command.add_argument(
        "--connections",
        type=int,
        default=Warehouse.connections,
        help="per table, at most",
    )
    command.add_argument(
        "--at-least-once",
        action="store_true",
        help="skip staging; a crash may repeat rows",
    )

    command = add_command(publish, _topic_options, _feed_options)
    command.add_argument(
        "--ticks", required=True, metavar="PATH", help="the wide tick log"
    )
    destination = (DESTINATION.latitude, DESTINATION.longitude)
    command.add_argument(
        "--destination",
        type=float,
        nargs=2,
        default=destination,
        metavar=("LAT", "LON"),
    )

    command = add_command(
        replay, _lake_options, _topic_options, _layout_options, _stream_options
    )
    command.add_argument(
        "--checkpoints", metavar="PATH", help="default: checkpoints/replay in the lake"
    )

    command = add_command(follow, _topic_options, _stream_options)
    command.add_argument("table", choices=_LIVE_TABLES)
    command.add_argument(
        "--output", required=True, metavar="ROOT", help="the table's folder"
    )
    command.add_argument(
        "--fill-from",
        metavar="LAKE",
        help="start a table of devices from the landed records",
    )
    command.add_argument(
        "--period",
        dest="period_s",
        type=int,
        metavar="SECONDS",
        help="of history; default: a day",
    )
    command.add_argument(
        "--most-ahead",
        dest="most_ahead_s",
        type=int,
        metavar="SECONDS",
        help="clocks further ahead close no window",
    )

    command = add_command(load, _lake_options)
    command.add_argument(
        "--ticks", required=True, metavar="PATH", help="the wide tick log"
    )

    command = add_command(compact, _lake_options, _result_options)
    command.add_argument(
        "--target", required=True, metavar="ROOT", help="the compacted lake"
    )
    command.add_argument("--file-megabytes", type=int, default=128, metavar="N")

    command = add_command(backfill, _topic_options, _lake_options, _feed_options)
    command.add_argument(
        "--day", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    command = add_command(crawl, _lake_options)
    command.add_argument(
        "--catalog", required=True, metavar="PATH", help="the catalog table"
    )
    command.add_argument(
        "--database",
        metavar="NAME",
        help="also enter the datasets in the metastore, as tables",
    )

    command = add_command(unused)
    command.add_argument("table", metavar="PATH", help="a folder that holds _versions")

    command = add_command(sql, _lake_options, _layout_options, _result_options)
    command.add_argument("statement")

    command = add_command(run, _result_options)
    command.add_argument("plan", choices=all_plans(), metavar="PLAN")
    command.add_argument(
        "--tables",
        required=True,
        metavar="DIR",
        help="the folder of <name>.parquet tables",
    )

    commands.add_parser("plans", help="List the ready-made plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.job is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(plan)}" for name, plan in all_plans().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    settings = {"spark.sql.catalogImplementation": "hive"} if arguments.database else {}
    spark = build_session(f"kerbflow {arguments.job.__name__}", settings=settings)
    credentials = os.environ.get(ACCESS_KEY_ENV_VAR), os.environ.get(SECRET_KEY_ENV_VAR)
    ObjectStore(arguments.store_endpoint, *credentials).attach(spark)
    arguments.job(spark, arguments)
