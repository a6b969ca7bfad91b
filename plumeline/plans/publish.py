"""Producer jobs: publish landed polls or replay the raw table as JSON messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, READINGS_TOPIC
from plumeline.ingest.coverage import select_polled_sensors
from plumeline.ingest.messages import encode_readings
from plumeline.ingest.replies import PAGE_KEY, flatten_pages, get_first_successful_pages
from plumeline.operators.lineage import cached
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import MessageLog
from plumeline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def publish_polls(
    inputs: Inputs, log: MessageLog, warehouse: Warehouse, topic: str = READINGS_TOPIC
) -> DataFrame:
    """Publish newly landed pages, and return cumulative message counts per poll and city.

    ``published_pages`` tracks the pages sent to each topic, so later runs send only new polls and
    refetched pages. It is written after the messages, giving at-least-once delivery: a failure
    between the two writes causes duplicates, which staging removes.
    """
    pages = get_first_successful_pages(inputs.read("measurement_pages")).withColumn(
        "topic", F.lit(topic)
    )
    page_keys = pages.select("topic", *PAGE_KEY)
    published_pages = warehouse.table("published_pages").create_if_missing(
        page_keys.schema
    )
    report = warehouse.table("published_messages")
    topic_filter = F.col("topic") == topic

    new_pages = pages.join(
        published_pages.read().filter(topic_filter), list(PAGE_KEY), "left_anti"
    )
    sensors = select_polled_sensors(
        inputs.read("cities"), inputs.read("stations"), inputs.read("sensors")
    )
    with cached(flatten_pages(new_pages, sensors)) as readings:
        log.publish(encode_readings(readings), topic)
        report.append(
            readings.groupBy(F.lit(topic).alias("topic"), "ingested_at", *CITY).count()
        )
    published_pages.append(new_pages.select(*page_keys.columns))
    logger.info(
        "published to %s; the counts per poll and city are in %s", topic, report.path
    )
    counts = report.read().filter(topic_filter).groupBy("ingested_at", *CITY)
    return counts.agg(F.sum("count").alias("messages"))


def replay_raw(
    raw: DataFrame, log: MessageLog, topic: str = READINGS_TOPIC
) -> DataFrame:
    """Publish every raw row that has a finite value, and return those rows with their payload."""
    messages = encode_readings(raw)
    log.publish(messages, topic)
    return messages
