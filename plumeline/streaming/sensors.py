"""Streaming per-sensor state: alerts and online sessions.

Each batch recomputes only the sensors it contains, starting from each sensor's earliest timestamp
in the batch, since rows that ended before then cannot change. Tables are sharded by end time and
sensor, and only shards with changed rows are rewritten.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.analytics.alerts import (
    aggregate_alerts,
    build_daily_segments,
    resolve_alert_state,
)
from plumeline.catalog import PM25
from plumeline.functions.clock import to_micros, micros_between, period_number, utc_date
from plumeline.models.staging import prepare_deliveries
from plumeline.operators.keyed import filter_partitions, get_partition_values
from plumeline.operators.lineage import temporary_steps
from plumeline.operators.sequences import group_into_spans, merge_spans
from plumeline.operators.upsert import replace_rows
from plumeline.plans.layout import sensor_bucket
from plumeline.plans.merge import ReadingsTable
from plumeline.sources.warehouse import Batch, Table, Warehouse
from plumeline.streaming.runner import Live, run_stream

MAX_SILENCE = timedelta(hours=6)

_BUCKETS = 16
_SHARD_PERIOD = timedelta(days=28)
# Sentinel period for rows that are still open. It is later than any timestamp's period.
_OPEN_PERIOD = 10**7


def maintain_alerts(
    raw: DataFrame, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Maintain PM2.5 alerts. Late and revised readings update or retract existing alerts."""

    def resolve_segments(df: DataFrame) -> DataFrame:
        return resolve_alert_state(df).withColumn("ended_on", utc_date("closed_at"))

    def build_alerts(df: DataFrame) -> DataFrame:
        return aggregate_alerts(df).withColumn("shard", _shard("closed_at"))

    deliveries_df = prepare_deliveries(raw, ["location_id"], [PM25])
    readings = ReadingsTable(warehouse, "alerts_readings", deliveries_df.schema)
    empty_df = resolve_segments(build_daily_segments(readings.table.read([])))
    segments_table = warehouse.table("alerts_pieces", "ended_on").create_if_missing(
        empty_df.schema
    )
    alerts_table = warehouse.table("alerts", "shard").create_if_missing(
        build_alerts(empty_df).schema
    )
    join_keys = ["sensor_id", "day"]

    def recompute_alerts(
        sensor_days_df: DataFrame, changed_days: set[int], progress: Batch
    ) -> None:
        start_days_df = sensor_days_df.groupBy("sensor_id").agg(
            F.min("day").alias("since")
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            is_affected = F.isnull("closed_at") | (
                utc_date("closed_at") >= F.col("since")
            )
            return (
                df.join(start_days_df, "sensor_id")
                .filter(is_affected)
                .select(*df.columns)
            )

        def read_affected_segments() -> DataFrame:
            end_days = [
                day
                for day in segments_table.partitions()
                if day is None or day >= min(changed_days)
            ]
            return filter_affected(segments_table.read(end_days))

        readings_df = readings.table.read(changed_days).withColumn(
            "day", utc_date("measured_at")
        )
        recomputed_df = build_daily_segments(
            readings_df.join(sensor_days_df, join_keys, "semi")
        )
        old_segments_df = read_affected_segments()
        retained_df = old_segments_df.join(sensor_days_df, join_keys, "anti").select(
            *recomputed_df.columns
        )
        replace_rows(
            segments_table,
            old_segments_df,
            resolve_segments(retained_df.union(recomputed_df)),
            progress,
        )
        old_alerts_df = filter_affected(
            _read_shards_since(alerts_table, min(changed_days))
        )
        replace_rows(
            alerts_table,
            old_alerts_df,
            build_alerts(read_affected_segments()),
            progress,
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        readings.merge(batch_df, batch)
        if changed_days := readings.table.changed_for(alerts_table):
            batch_keys_df = batch_df.select(
                "sensor_id", utc_date("measured_at").alias("day")
            )
            with temporary_steps() as materialize:
                sensor_days_df = materialize(
                    filter_partitions(batch_keys_df, "day", changed_days).distinct()
                )
                recompute_alerts(
                    sensor_days_df, changed_days, readings.table.progress()
                )

    run_stream(deliveries_df, process_batch, warehouse.checkpoint("alerts"), live)
    return alerts_table.read().drop("shard")


def maintain_sessions(
    raw: DataFrame, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Sessionize each sensor's reports, valid or not, splitting on gaps over ``MAX_SILENCE``.

    Reports are append-only, so sessions can only grow or merge. Existing sessions are merged
    incrementally with new reports and never rebuilt.
    """
    sensor_key = ["sensor_id"]
    report_key = ["sensor_id", "measured_at"]

    def sessionize(df: DataFrame) -> DataFrame:
        return group_into_spans(df, sensor_key, "measured_at", MAX_SILENCE)

    def add_shard(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", _shard("last_seen"))

    stream_df = (
        raw.select(*report_key).dropna().withColumn("day", utc_date("measured_at"))
    )
    reports_table = warehouse.table("sessions_reports", "day").create_if_missing(
        stream_df.schema
    )
    sessions_table = warehouse.table("sessions", "shard")
    sessions_table.create_if_missing(
        add_shard(sessionize(reports_table.read([]))).schema
    )

    def update_sessions(
        new_reports_df: DataFrame, first_day: int, batch: Batch
    ) -> None:
        start_times_df = new_reports_df.groupBy("sensor_id").agg(
            F.min("measured_at").alias("since")
        )
        sessions_df = _read_shards_since(
            sessions_table, first_day - MAX_SILENCE.days - 1
        )
        is_affected = micros_between("last_seen", "since") <= to_micros(MAX_SILENCE)
        old_df = (
            sessions_df.join(start_times_df, "sensor_id")
            .filter(is_affected)
            .select(*sessions_df.columns)
        )
        merged_df = merge_spans(
            old_df.drop("shard").unionByName(sessionize(new_reports_df)),
            sensor_key,
            MAX_SILENCE,
        )
        replace_rows(sessions_table, old_df, add_shard(merged_df), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_reports_df = reports_table.read(get_partition_values(batch_df, "day"))
        with temporary_steps() as materialize:
            new_reports_df = materialize(
                batch_df.distinct().join(existing_reports_df, report_key, "anti")
            )
            if days := get_partition_values(new_reports_df, "day"):
                # Sessions first: if the job stops in between, the replay finds the same new reports.
                update_sessions(new_reports_df, min(days), batch)
                reports_table.append(new_reports_df, batch)

    run_stream(stream_df, process_batch, warehouse.checkpoint("sessions"), live)
    return sessions_table.read().drop("shard")


def _shard(end_time_col: str) -> Column:
    period = F.coalesce(period_number(end_time_col, _SHARD_PERIOD), F.lit(_OPEN_PERIOD))
    return period * _BUCKETS + sensor_bucket(_BUCKETS)


def _read_shards_since(table: Table, epoch_day: int) -> DataFrame:
    """Read the shards that may hold open rows or rows that ended on or after ``epoch_day``."""
    first_shard = epoch_day // _SHARD_PERIOD.days * _BUCKETS
    return table.read(shard for shard in table.partitions() if shard >= first_shard)
