"""Ingestion queries that publish landed API responses as messages and load them into tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.catalog import CORRECTIONS_TOPIC, READINGS_TOPIC
from plumeline.ingest.coverage import find_nearest_stations, compute_sensor_coverage
from plumeline.ingest.messages import dead_letters, decode_messages, loadable_rows
from plumeline.ingest.replies import audit_requests
from plumeline.plans.chains import rank_from_topic, score_polls
from plumeline.plans.publish import publish_polls, replay_raw
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import FolderLog
from plumeline.sources.warehouse import Warehouse
from plumeline.streaming.connector import SinkConfig, describe_tables, run_sink
from plumeline.streaming.consumer import apply_corrections, load_raw
from plumeline.streaming.groups import ConsumerGroup

# (group ID, end time) per run. The loader pauses at the month boundary while its table is rebuilt.
GROUP_RUNS = (
    ("loader", datetime(2025, 3, 1, tzinfo=UTC)),
    ("rebuild", None),
    ("loader", None),
)


def stations_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to ten nearest stations within 25 km of each city centre."""
    inputs = Inputs(spark, folder)
    nearest = find_nearest_stations(inputs.read("cities"), inputs.read("stations"))
    return nearest.drop("latitude", "longitude")


def city_sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stations and sensors included in and excluded from each city's poll."""
    inputs = Inputs(spark, folder)
    return compute_sensor_coverage(
        inputs.read("cities"), inputs.read("stations"), inputs.read("sensors")
    )


def page_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Identify failed or incomplete requests so that they can be retried."""
    return audit_requests(Inputs(spark, folder).read("measurement_pages"))


def poll_publish_messages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Publish landed API responses as flat JSON messages, and read the topic back."""
    warehouse = Warehouse(spark, output)
    log = FolderLog(spark, warehouse.path)
    publish_polls(Inputs(spark, folder), log, warehouse, topic)
    return loadable_rows(decode_messages(log.read([topic])))


def replay_raw_as_messages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Replay the raw table as messages to backfill a topic or populate a new sink."""
    log = FolderLog(spark, Warehouse(spark, output).path)
    published = replay_raw(Inputs(spark, folder).read("raw_measurements"), log, topic)
    return published.select(
        "sensor_id", "measured_at", "ingested_at", "value", "payload"
    )


def consume_load_raw(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Stream a topic's readings into the typed raw table with exactly-once semantics."""
    return load_raw(FolderLog(spark, folder), Warehouse(spark, output), topic)


def consumer_group_loads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = READINGS_TOPIC,
    runs: Sequence[tuple[str, datetime | None]] = GROUP_RUNS,
) -> DataFrame:
    """Run the given consumer groups, and report each run's progress and lag per partition."""
    log = FolderLog(spark, folder)
    warehouse = Warehouse(spark, output)
    reports = (
        ConsumerGroup(log, warehouse, group_id, topic)
        .run(end_time)
        .select(F.lit(run_no).alias("run_no"), F.lit(group_id).alias("group_id"), "*")
        for run_no, (group_id, end_time) in enumerate(runs, start=1)
    )
    return reduce(DataFrame.union, reports)


def connector_sink_topics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream each topic into a table with schema evolution, and list the resulting columns."""
    config = SinkConfig(source=folder, target=Warehouse(spark, output).path)
    return describe_tables(run_sink(spark, config))


def keyed_upsert_delete(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = CORRECTIONS_TOPIC,
) -> DataFrame:
    """Apply a keyed topic to a table, upserting rows by key and deleting them on tombstones."""
    return apply_corrections(FolderLog(spark, folder), Warehouse(spark, output), topic)


def dead_letter_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that yield no reading, with their offset and rejection reason."""
    rejected_messages = dead_letters(decode_messages(FolderLog(spark, folder).read()))
    return Warehouse(spark, output).store("dead_letters", rejected_messages)


def poll_to_risk_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from landed API responses to daily health risk per city."""
    warehouse = Warehouse(spark, output)
    return score_polls(
        Inputs(spark, folder), FolderLog(spark, warehouse.path), warehouse
    )


def topic_to_city_ranking(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from the message stream to the city pollution ranking."""
    return rank_from_topic(FolderLog(spark, folder), Warehouse(spark, output), as_of)
