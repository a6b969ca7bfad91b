"""Data quality audits of the message feed, the raw table and the sensors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeline.analytics import distributions
from plumeline.catalog import READINGS_TOPIC
from plumeline.ingest.messages import decode_messages, loadable_rows
from plumeline.models.star import open_star
from plumeline.quality import deliveries, feed, network, sensors
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import FolderLog
from plumeline.sources.warehouse import Warehouse


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON fields and types observed in each topic, and when they appeared."""
    return feed.detect_schema_drift(FolderLog(spark, folder).read())


def sink_reconciliation(
    spark: SparkSession, folder: str, topic: str = READINGS_TOPIC
) -> DataFrame:
    """Reconcile a topic with the raw table, reporting lost, duplicate and pending rows per poll."""
    published = loadable_rows(decode_messages(FolderLog(spark, folder).read([topic])))
    return feed.reconcile(published, _raw(spark, folder))


def poll_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each poll is new, duplicated or outside the lookback window."""
    return deliveries.compute_poll_yield(_raw(spark, folder))


def arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first-arrival latency of readings per city, to help size the lookback window."""
    return deliveries.compute_arrival_delays(_raw(spark, folder))


def raw_history_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the raw table with duplicate deliveries compacted into one row."""
    return Warehouse(spark, output).store(
        "raw_compacted", deliveries.compact(_raw(spark, folder))
    )


def raw_reject_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count raw rows by outcome (kept, superseded or rejected) and quarantine rejected rows."""
    raw = _raw(spark, folder)
    Warehouse(spark, output).store("raw_quarantine", deliveries.get_rejected_rows(raw))
    return deliveries.count_row_outcomes(raw)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile daily nulls and distinct values per raw column to detect feed changes."""
    return deliveries.profile_columns(_raw(spark, folder))


def reading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings whose value changed between polls, with their first and final values."""
    return deliveries.find_revised_readings(_raw(spark, folder))


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each station's name and coordinates."""
    return deliveries.build_station_history(_raw(spark, folder))


def approx_distinct_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct reading, sensor and station counts per day, per month and overall."""
    sketches = distributions.daily_distinct_sketches(_raw(spark, folder))
    stored_sketches = Warehouse(spark, output).store(
        "daily_distinct_sketches", sketches
    )
    return distributions.estimated_distinct_counts(stored_sketches)


def city_feed_freshness(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Report each listed city's feed lag and the gaps that polling can no longer backfill."""
    return network.feed_freshness(
        _raw(spark, folder), Inputs(spark, folder).read("cities"), as_of
    )


def contested_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations polled under multiple cities, with the city assigned to each in the marts."""
    return network.shared_stations(
        _raw(spark, folder), open_star(spark, folder).locations
    )


def station_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting stations whose registry entry is missing or differs in location or name."""
    registry = Inputs(spark, folder).read("stations")
    return network.registry_differences(open_star(spark, folder).locations, registry)


def unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find parameters reported in multiple units, which distorts means and fans out fact rows."""
    return sensors.detect_mixed_units(
        open_star(spark, folder).bare_readings(details=["unit"])
    )


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps that are long relative to each sensor's usual reporting interval."""
    return sensors.detect_outages(_load_readings(spark, folder))


def sensor_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours covered per sensor and day, including days with no readings."""
    return sensors.compute_daily_completeness(_load_readings(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a sensor reported a constant value."""
    return sensors.detect_stuck_runs(_load_readings(spark, folder))


def sensor_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect individual outlier readings far outside their sensor's daily range."""
    return sensors.detect_spikes(_load_readings(spark, folder))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("raw_measurements")


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return open_star(spark, folder).bare_readings()
