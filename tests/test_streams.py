"""Test that streaming tables match batch results regardless of batching, order or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from plumeline.functions.clock import to_epoch_day
from plumeline.queries import models
from plumeline.sources.inputs import Inputs
from plumeline.sources.warehouse import Table
from plumeline.streaming import sensors
from plumeline.streaming.consumer import load_raw
from tests.odd_network import make_edge_case_deliveries
from tests.rows import (
    time_at,
    make_delivery,
    write_input_file,
    make_message,
    payload,
    values,
)


def read_raw_stream(spark, input_dir):
    return Inputs(spark, str(input_dir)).stream("raw_measurements", files_per_batch=1)


@pytest.fixture(scope="module")
def late_batches(tmp_path_factory) -> str:
    """Write three edge-case batches: most rows, late rows for two middle days, then for the final days."""
    rng, batches = random.Random(0), ([], [], [])
    for row in make_edge_case_deliveries():
        day = row["measured_at"].day if row["measured_at"] else 0
        late_batch_index = {13: 1, 14: 1, 17: 2, 18: 2}.get(day, 0)
        batches[rng.choice([0, late_batch_index])].append(row)
    input_dir = tmp_path_factory.mktemp("late")
    for rows in batches:
        write_input_file(input_dir, "raw_measurements", rows)
    return str(input_dir)


def make_calendar_boundary_deliveries(poll_index: int) -> list[dict]:
    """Build hourly readings that cross from year 0 into year 1 and from 9999 into 10000."""
    year_1, year_10000 = (
        to_epoch_day(day) * 24 for day in ("0001-01-01", "10000-01-01")
    )
    epoch_hours = [
        *range(year_1 - 4, year_1 + 21),
        *range(year_10000 - 23, year_10000 + 4),
    ]
    overrides = {"ingested_at": time_at(poll_index), "value": 80.0 + poll_index}
    return [
        make_delivery(
            measured_at=hour * 3_600_000_000, parameter=parameter, **overrides
        )
        for hour in epoch_hours
        for parameter in ("pm25", "temperature")
    ]


@pytest.fixture(scope="module")
def broken_clocks(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("clocks")
    write_input_file(
        input_dir, "raw_measurements", make_calendar_boundary_deliveries(0)
    )
    return write_input_file(
        input_dir,
        "raw_measurements",
        [*make_calendar_boundary_deliveries(1), make_delivery(value=80.0)],
    )


def test_merge_upserts_messages_with_out_of_range_timestamps(
    spark, tmp_path, warehouse
):
    write_input_file(tmp_path, "raw_measurements", make_calendar_boundary_deliveries(0))
    timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"]
    messages = [
        make_message(offset, payload(measured_at=ts))
        for offset, ts in enumerate(timestamps)
    ]
    merged_df = models.incremental_staging_merge(
        spark, write_input_file(tmp_path, "topic_messages", messages)
    )
    assert values(merged_df.filter("change != 'kept'"), "change") == [
        "inserted",
        "updated",
    ]


def test_alerts_match_sequential_reference_across_revisions(spark, tmp_path, warehouse):
    def compute_expected_alerts(series: list[tuple]) -> list[tuple]:
        alerts, streak, alert_readings = [], 0, []
        for ts, value in [*series, (None, 0.0)]:
            streak = streak + 1 if value > 55 else 0
            if alert_readings and value <= 35:
                alerts.append(
                    (
                        alert_readings[0][0],
                        ts,
                        len(alert_readings),
                        max(v for _, v in alert_readings),
                    )
                )
                alert_readings = []
            elif alert_readings or streak >= 3:
                alert_readings.append((ts, value))
        return alerts

    rng = random.Random(0)
    series_by_sensor = {sensor_id: {} for sensor_id in range(60)}
    for poll_index, first_day in enumerate([0, 6, 3, 9]):
        rows = []
        for sensor_id, series in series_by_sensor.items():
            for hour in rng.sample(
                range(24 * first_day, 24 * first_day + 144), 2 + sensor_id
            ):
                series[time_at(hour)] = value = rng.choice(
                    [35.0, 55.0, 56.0, 70.0, 80.0, 99.0]
                )
                overrides = {
                    "measured_at": time_at(hour),
                    "ingested_at": time_at(days=20 + poll_index),
                    "value": value,
                }
                rows.append(make_delivery(sensor_id=sensor_id, **overrides))
        write_input_file(tmp_path, "raw_measurements", rows)
        alerts_df = sensors.maintain_alerts(read_raw_stream(spark, tmp_path), warehouse)
        assert values(
            alerts_df, "sensor_id", "opened_at", "closed_at", "readings", "peak_value"
        ) == [
            (sensor_id, *alert)
            for sensor_id in series_by_sensor
            for alert in compute_expected_alerts(
                sorted(series_by_sensor[sensor_id].items())
            )
        ]


def test_late_report_merges_two_sessions(spark, tmp_path, warehouse):
    def ingest_and_get_sessions(*hours: int) -> list:
        write_input_file(
            tmp_path,
            "raw_measurements",
            [make_delivery(measured_at=time_at(h), value=None) for h in hours],
        )
        sessions_df = sensors.maintain_sessions(
            read_raw_stream(spark, tmp_path), warehouse
        )
        return values(sessions_df, "first_seen", "last_seen", "reports")

    assert ingest_and_get_sessions(20, 32) == [
        (time_at(20), time_at(20), 1),
        (time_at(32), time_at(32), 1),
    ]
    assert ingest_and_get_sessions(26, 26, 32) == [(time_at(20), time_at(32), 3)]
