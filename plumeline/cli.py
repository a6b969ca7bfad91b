"""Command-line interface. Run with ``python -m plumeline <job>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import signal
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plumeline.analytics.city_hours import hourly_means
from plumeline.catalog import CORRECTIONS_TOPIC, PM25, READINGS_TOPIC
from plumeline.learning.forecast import forecast_ahead
from plumeline.learning.warning import build_daily_features, predict_next_day
from plumeline.models.star import open_star
from plumeline.plans.build import DEFAULT_MODELS, BuildError, build_models, check_models
from plumeline.plans.chains import rank_from_topic, score_polls
from plumeline.plans.dashboard import publish_marts
from plumeline.plans.merge import StagingTable, merge_increment
from plumeline.plans.publish import publish_polls, replay_raw
from plumeline.plans.refresh import refresh_in_loads
from plumeline.plans.restate import restate_risk
from plumeline.queries.learning import pm25_hourly_forecast, unhealthy_day_warning
from plumeline.queries.registry import get_named_queries
from plumeline.session import start_session
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import MessageLog, open_log
from plumeline.sources.warehouse import Warehouse
from plumeline.streaming import cities, consumer, readings, sensors
from plumeline.streaming.connector import SinkConfig, describe_tables, run_sink
from plumeline.streaming.groups import ConsumerGroup
from plumeline.streaming.runner import Live

LIVE_TABLES = {
    "staging": readings.maintain_staging,
    "daily-mart": readings.maintain_daily_mart,
    "latest": readings.maintain_latest,
    "first-arrivals": readings.pass_on_first_arrivals,
    "city-days": cities.maintain_city_days,
    "hourly-pairs": cities.maintain_hourly_pairs,
    "sliding-pm25": cities.maintain_sliding_pm25,
    "alerts": sensors.maintain_alerts,
    "sessions": sensors.maintain_sessions,
}

logger = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job completes with a failure that must be reported to the caller."""


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish newly landed API responses as JSON messages."""
    inputs = Inputs(spark, args.input)
    return publish_polls(
        inputs, _open_message_log(spark, args), _open_warehouse(spark, args), args.topic
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the raw table to a topic."""
    replay_raw(_raw(spark, args), _open_message_log(spark, args), args.topic)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream readings from a topic into the raw table."""
    consumer.load_raw(
        _open_message_log(spark, args),
        _open_warehouse(spark, args),
        args.topic,
        args.table,
        _configure_live_mode(args),
    )


def consume_as(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a topic into a consumer group's raw table and report its progress and lag."""
    log = _open_message_log(spark, args)
    warehouse = _open_warehouse(spark, args)
    group = ConsumerGroup(log, warehouse, args.group_id, args.topic, args.table)
    return group.run(args.until, _configure_live_mode(args))


def correct(spark: SparkSession, args: Namespace) -> None:
    """Stream a keyed topic of corrections into a table."""
    log = _open_message_log(spark, args)
    warehouse = _open_warehouse(spark, args)
    consumer.apply_corrections(
        log, warehouse, args.topic, args.table, _configure_live_mode(args)
    )


def watch_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track hourly counts of valid and invalid messages."""
    return consumer.track_feed_health(
        _open_message_log(spark, args),
        _open_warehouse(spark, args),
        _configure_live_mode(args),
    )


def sink(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream topics into tables with schema evolution, using a JSON config file."""
    config = SinkConfig.from_json(args.config.read_text(encoding="utf-8"))
    return describe_tables(run_sink(spark, config, _configure_live_mode(args)))


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the models from the raw table."""
    return build_models(
        _raw(spark, args), _open_warehouse(spark, args), args.as_of, args.select
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts and publish them as tables in a catalog database."""
    publish_marts(
        _raw(spark, args), _open_warehouse(spark, args), args.database, args.as_of
    )


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply corrections from a topic to the readings and restate the daily health risk."""
    return restate_risk(
        _raw(spark, args),
        _open_message_log(spark, args).read([args.topic]),
        _open_warehouse(spark, args),
    )


def test(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run data quality tests on the built models and fail the job if any test fails."""
    results = check_models(_open_warehouse(spark, args))
    if failed := results.filter("NOT passed").collect():
        raise JobFailed(
            ", ".join(f"{row.test_name} ({row.failures} rows)" for row in failed)
        )
    return results


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new raw rows into the stored staging table."""
    merged = merge_increment(
        StagingTable(_open_warehouse(spark, args)), _raw(spark, args)
    )
    return merged.groupBy("change").count()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily mart from new raw rows, rewriting only affected dates."""
    refresh_in_loads(_raw(spark, args), _open_warehouse(spark, args), args.cutoffs)


def live(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from the stream of raw rows."""
    raw = Inputs(spark, args.input).stream("raw_measurements", args.batch_size)
    LIVE_TABLES[args.live_table](
        raw, _open_warehouse(spark, args), _configure_live_mode(args)
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from landed API responses to daily health risk scores."""
    return score_polls(
        Inputs(spark, args.input),
        _open_message_log(spark, args),
        _open_warehouse(spark, args),
        args.topic,
    )


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from the topic to the city ranking."""
    ranking = rank_from_topic(
        _open_message_log(spark, args),
        _open_warehouse(spark, args),
        args.as_of,
        args.topic,
    )
    return ranking.orderBy("pollution_rank")


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the forecast and warning models, and log their holdout errors."""
    for job in (pm25_hourly_forecast, unhealthy_day_warning):
        job(spark, args.input, args.warehouse, args.test_from)


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast each city's PM2.5 six hours ahead with the saved model."""
    star = open_star(spark, args.input)
    warehouse = _open_warehouse(spark, args)
    hourly_pm25 = hourly_means(star.readings(PM25), star.locations)
    return warehouse.store("pm25_forecasts", forecast_ahead(hourly_pm25, warehouse))


def warn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each city's probability of an unhealthy next day with the saved model."""
    star = open_star(spark, args.input)
    warehouse = _open_warehouse(spark, args)
    features = build_daily_features(star.readings(PM25), star.locations)
    return warehouse.store(
        "unhealthy_day_warnings", predict_next_day(features, warehouse)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact table partitions that have many small files, and list unused folders."""
    table = _open_warehouse(spark, args).table(args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query and show or export the result."""
    query_fn = get_named_queries()[args.name]
    options = {"output": args.output, "as_of": args.as_of}
    supported_options = inspect.signature(query_fn).parameters.keys() & options.keys()
    result = query_fn(
        spark, args.input, **{name: options[name] for name in supported_options}
    )
    if args.export is None:
        return result
    result.write.format(args.format).option("header", True).save(args.export)
    return None


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_SETTINGS = {
    "action": "append",
    "default": [],
    "type": _setting,
    "metavar": "KEY=VALUE",
}

_OPTIONS = {
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "live_table": {"choices": list(LIVE_TABLES)},
    "config": {"type": Path, "help": "JSON file with the settings of the sink"},
    "group_id": {"help": "name of the consumer group"},
    "--input": {"required": True, "help": "folder of input tables"},
    "--warehouse": {"required": True, "help": "folder of stored tables"},
    "--output": {"help": "folder for what the query stores (default: scratch space)"},
    "--log": {"required": True, "help": "kafka://host:port, or a folder"},
    "--client": {
        **_SETTINGS,
        "help": "a setting of the Kafka client, such as sasl.mechanism",
    },
    "--until": {
        "type": _instant,
        "help": "stop before the first message sent from then on",
    },
    "--database": {"required": True, "help": "database in the catalog"},
    "--topic": {"default": READINGS_TOPIC, "help": "default: %(default)s"},
    "--table": {"default": "raw_measurements", "help": "default: %(default)s"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "report date (default: today in UTC)",
    },
    "--test-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first held-out date",
    },
    "--select": {"nargs": "+", "default": DEFAULT_MODELS, "help": "models to build"},
    "--cutoffs": {
        "nargs": "+",
        "type": date.fromisoformat,
        "default": (),
        "help": "load borders",
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--batch-size": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) per batch",
    },
    "--export": {"help": "new folder to write the rows to"},
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
}

_JOBS = {
    publish: "--input --log --client --warehouse --topic",
    replay: "--input --log --client --topic",
    consume: "--log --client --warehouse --topic --table --every --batch-size",
    consume_as: "group_id --log --client --warehouse --topic --table --until --every --batch-size",
    correct: "--log --client --warehouse --topic --table --every --batch-size",
    watch_feed: "--log --client --warehouse --every --batch-size",
    sink: "config --every",
    build: "--input --warehouse --as-of --select",
    dashboard: "--input --warehouse --database --as-of",
    restate: "--input --log --client --warehouse --topic",
    test: "--warehouse",
    merge: "--input --warehouse",
    refresh: "--input --warehouse --cutoffs",
    live: "live_table --input --warehouse --every --batch-size",
    score: "--input --log --client --warehouse --topic",
    rank: "--log --client --warehouse --topic --as-of",
    train: "--input --warehouse --test-from",
    forecast: "--input --warehouse",
    warn: "--input --warehouse",
    compact: "--warehouse --table",
    query: "name --input --output --as-of --export --format",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumeline").setLevel(logging.INFO)
    spark = start_session(f"plumeline {args.job.__name__}", dict(args.conf))
    try:
        result = args.job(spark, args)
    except (BuildError, JobFailed) as exc:
        logger.error("%s failed: %s", args.job.__name__, exc)
        return 1
    if result is not None:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumeline", description="Air quality jobs on Spark."
    )
    parser.add_argument("--conf", **_SETTINGS, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, batch_size=None)
    subparsers.choices["correct"].set_defaults(
        topic=CORRECTIONS_TOPIC, table="corrections"
    )
    subparsers.choices["restate"].set_defaults(topic=CORRECTIONS_TOPIC)
    return parser


def _raw(spark: SparkSession, args: Namespace) -> DataFrame:
    return Inputs(spark, args.input).read("raw_measurements")


def _open_message_log(spark: SparkSession, args: Namespace) -> MessageLog:
    return open_log(spark, args.log, args.batch_size, dict(args.client))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _configure_live_mode(args: Namespace) -> Live | None:
    """With ``--every``, set the job to run until SIGINT or SIGTERM, then flush the last batch."""
    if args.every is None:
        return None
    live_options = Live(args.every)
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: live_options.stop.set())
    return live_options
