"""Tests for the CLI, run against the shared test Spark session."""

import json

import pytest

from plumeline import cli
from tests.rows import time_at, make_delivery, write_input_file, values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)
    return lambda command: cli.main(command.split())


def test_failed_data_tests_return_nonzero_exit_code(run, warehouse, tmp_path, caplog):
    for row, exit_code in ((make_delivery(), 0), (make_delivery(parameter="ufp"), 1)):
        input_dir = write_input_file(tmp_path, "raw_measurements", [row])
        assert run(f"build --input {input_dir} --warehouse {warehouse.path}") == 0
        assert run(f"test --warehouse {warehouse.path}") == exit_code
    assert "pollutant_category_accepted (1 rows)" in caplog.text


def test_incremental_and_streaming_jobs_keep_latest_revision(run, warehouse, tmp_path):
    rows = [make_delivery(), make_delivery(value=20.0, ingested_at=time_at(days=2))]
    path_args = f"--input {write_input_file(tmp_path, 'raw_measurements', rows)} --warehouse {warehouse.path}"
    for job in ("merge", "refresh --cutoffs 2025-02-11", "live latest"):
        assert run(f"{job} {path_args}") == 0
    assert values(warehouse.read("stg_measurements"), "value") == [20.0]
    assert values(warehouse.read("agg_city_daily"), "avg_value") == [20.0]
    assert values(warehouse.read("latest_readings"), "value") == [20.0]


def test_replay_feeds_downstream_consumers(run, warehouse, tmp_path):
    input_dir = write_input_file(tmp_path, "raw_measurements", [make_delivery()])
    log_dir = tmp_path / "log"
    config_path = tmp_path / "sink.json"
    config_path.write_text(
        json.dumps(
            {"source": str(log_dir), "target": warehouse.path, "topics": ["a.b"]}
        )
    )
    assert run(f"replay --input {input_dir} --log {log_dir} --topic a.b") == 0
    assert run(f"sink {config_path}") == 0
    assert run(f"compact --warehouse {warehouse.path} --table a_b") == 0
    assert run(f"watch-feed --log {log_dir} --warehouse {warehouse.path}") == 0
    assert run(f"correct --log {log_dir} --warehouse {warehouse.path} --topic a.b") == 0
    consumer_args = f"--log {log_dir} --client client.id=test --warehouse {warehouse.path} --topic a.b"
    assert run(f"consume-as audit {consumer_args} --until 9000-01-01") == 0
    assert run(f"restate --input {input_dir} {consumer_args}") == 0
    assert (
        run(
            f"dashboard --input {input_dir} --warehouse {tmp_path / 'marts'} --database cli"
        )
        == 0
    )
    assert values(warehouse.read("a_b"), "value") == [10.0]
    assert values(warehouse.read("restated_risk_scores"), "avg_after") == [10.0]
    assert values(warehouse.spark.table("cli.agg_city_daily"), "median_value") == [10.0]
    assert values(warehouse.read("feed_health"), "good") == [1]
    assert values(warehouse.read("corrections_set_aside"), "reason") == ["no_key"]


def test_trained_models_produce_forecasts_and_warnings(run, warehouse, tmp_path):
    rows = [
        make_delivery(measured_at=time_at(hour), value=hour % 70) for hour in range(120)
    ]
    path_args = f"--input {write_input_file(tmp_path, 'raw_measurements', rows)} --warehouse {warehouse.path}"
    for job in ("train --test-from 2025-02-14", "forecast", "warn"):
        assert run(f"{job} {path_args}") == 0
    assert values(warehouse.read("pm25_forecasts"), "hour_start") == [time_at(125)]
    assert values(warehouse.read("unhealthy_day_warnings"), "measured_date") == [
        time_at(120).date()
    ]
