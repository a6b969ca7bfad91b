"""Tests for published marts, consumer groups and restated risk scores."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from plumeline.models import marts
from plumeline.plans.build import BuildError
from plumeline.plans.dashboard import PUBLISHED_MARTS, publish_marts
from plumeline.queries.models import corrections_to_risk_scores
from plumeline.sources.warehouse import Table
from tests.rows import (
    time_at,
    make_delivery,
    make_df,
    write_input_file,
    make_message,
    payload,
    values,
)

PROGRESS_COLUMNS = (
    "partition_id",
    "messages",
    "loaded_rows",
    "next_offset",
    "lag_messages",
)


def test_sql_and_parquet_readers_see_only_last_successful_publish(spark, warehouse):
    def publish(*concentrations: float) -> None:
        rows = [
            make_delivery(sensor_id=sensor_id, value=value)
            for sensor_id, value in enumerate(concentrations)
        ]
        raw_df = make_df(spark, [*rows, make_delivery(parameter="temperature")])
        publish_marts(raw_df, warehouse, "air", date(2025, 3, 1))

    publish(99.0)
    publish(10.0, 20.0, 60.0)
    failure_patch = patch.object(
        marts, "moving_averages", side_effect=OSError("disk full")
    )
    with failure_patch, pytest.raises(BuildError):
        publish(1.0)

    daily_df = spark.sql("SELECT * FROM air.agg_city_daily")
    assert values(daily_df, "avg_value", "median_value", "p95_value") == [
        (30.0, 20.0, 56.0)
    ]
    assert values(spark.table("air.city_ranking"), "avg_pm25_30d") == [30.0]
    for name in PUBLISHED_MARTS:
        assert (
            duckdb.read_parquet(f"{warehouse.path}/{name}/**/*.parquet").shape[0] == 1
        )
    assert not list(Path(warehouse.path, "table-state").rglob("*.parquet"))


def test_latest_correction_upserts_or_deletes_reading(spark, tmp_path, warehouse):
    write_input_file(
        tmp_path,
        "raw_measurements",
        [make_delivery(sensor_id=sensor_id) for sensor_id in range(1, 6)],
    )
    corrections = [
        ("1|2025-02-10T07:00:00Z|pm25", None),
        (
            "1|2025-02-10T08:00:00+01:00| PM25",
            payload(value=100.0, ingested_at=time_at(0)),
        ),
        ("2|2025-02-10T07:00:00|pm25", ""),
        ("3|2025-02-10T07:00:00Z|pm25", payload(value=-1.0)),
        ("4|2025-02-10T07:00:00Z|pm25", "{"),
        ("5|yesterday|pm25", None),
        (None, payload()),
        ("9|2025-02-11T07:00:00Z|pm25", payload(value=20.0, location_id=77)),
    ]
    messages = (
        make_message(offset, text, msg_key=key, topic="readings.corrections")
        for offset, (key, text) in enumerate(corrections)
    )
    input_dir = write_input_file(tmp_path, "topic_messages", messages)
    for _ in range(2):
        restated_df = corrections_to_risk_scores(spark, input_dir, warehouse.path)
        assert values(restated_df) == [
            (date(2025, 2, 10), "Alder", "XA", 5, 3, 10.0, 40.0, 1, 3),
            (date(2025, 2, 11), None, None, 0, 1, None, 20.0, None, 2),
        ]
    assert values(warehouse.read("corrected_readings"), "sensor_id") == [1, 4, 5, 9]
    reasons = values(warehouse.read("unusable_corrections"), "reason")
    assert reasons == ["malformed", "no_key", "unreadable_key"]
