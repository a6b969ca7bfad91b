"""Tests for the producer, the consumers and the pipelines that connect them to the models."""

import json
import re
from dataclasses import replace

import pyarrow.compute as pc
import pytest
from plumeline.queries import ingestion
from plumeline.streaming.connector import ERROR_TABLE, SinkConfig, run_sink
from tests.compare import assert_tables_equal, run_reference_query
from tests.odd_network import CITIES
from tests.rows import (
    time_at,
    write_input_file,
    make_message,
    payload,
    make_response,
    make_sensor,
    make_station,
    values,
)
from tests.stops import run_with_failures


def get_malformed_messages(input_dir: str) -> list[dict]:
    dead_letters = run_reference_query(input_dir, "dead_letter_messages").to_pylist()
    return [
        message
        for message in dead_letters
        if message["reason"] in ("malformed", "bad_type")
    ]


def test_malformed_json_line_does_not_block_other_responses(spark, tmp_path):
    write_input_file(tmp_path, "cities", CITIES[:1])
    write_input_file(tmp_path, "stations", [make_station(1, 10.0, 20.0)])
    write_input_file(tmp_path, "sensors", [make_sensor(1, 1)])
    line = json.dumps(
        make_response(
            1, [(5.0, time_at(11).isoformat())], polled_at="2025-02-10T12:00:00"
        )
    )
    # The truncated line is synthetic test data.
    (tmp_path / "measurement_pages.json").write_text(f"{line[:-20]}\n{line}\n")
    published_df = ingestion.poll_publish_messages(spark, str(tmp_path))
    assert values(published_df, "ingested_at", "measured_at", "value") == [
        (time_at(12), time_at(11), 5.0)
    ]


def test_sink_evolves_schema_without_data_loss(spark, tmp_path, warehouse):
    extra_fields = [
        {},
        {"note": 1.5},
        {"note": "fog", "9": True},
        {"note": [1], "write": "x"},
    ]
    for offset, fields in enumerate(extra_fields):
        write_input_file(
            tmp_path,
            "topic_messages",
            [make_message(offset, payload(value=offset, **fields))],
        )
    settings = {"source": str(tmp_path), "target": warehouse.path, "batch_size": 1}
    run_sink(spark, SinkConfig.from_json(json.dumps(settings)))
    assert values(warehouse.read("readings_raw"), "value", "note", "9", "write") == [
        (0, None, None, None),
        (1, "1.5", None, None),
        (2, "fog", "true", None),
        (3, "[1]", None, "x"),
    ]


def test_sink_preserves_numeric_literals(spark, tmp_path, warehouse):
    fields = {
        "clock": "1740700800.123456789",
        "huge": "1e999",
        "list": '[1.10,-0.0,"7",[1E+400]]',
        "nested": '{"1":0.1000000000000000000001,"b":"say \\"2.50\\" #1#"}',
    }
    extra_json = "".join(f', "{name}": {text}' for name, text in fields.items())
    input_dir = write_input_file(
        tmp_path, "topic_messages", [make_message(0, f"{payload()[:-1]}{extra_json}}}")]
    )
    stored_df = run_sink(spark, SinkConfig(input_dir, warehouse.path)).read(
        "readings_raw"
    )
    assert values(stored_df, *fields) == [tuple(fields.values())]


@pytest.mark.parametrize(
    "option",
    ["auto_create_tables", "allow_new_fields", "tolerate_errors", "max_added_columns"],
)
def test_strict_sink_fails_and_can_be_resumed(spark, tmp_path, warehouse, option):
    input_dir = write_input_file(
        tmp_path,
        "topic_messages",
        [make_message(0, payload(note=1)), make_message(1, "{")],
    )
    config = SinkConfig(input_dir, warehouse.path)
    with pytest.raises(Exception, match="SinkError"):
        run_sink(spark, replace(config, **{option: False}))
    assert values(run_sink(spark, config).read("readings_raw"), "note") == ["1"]
    assert values(warehouse.read(ERROR_TABLE), "payload") == ["{"]


def test_poll_to_risk_scores_recovers_from_failures(
    spark, odd_network, tmp_path, warehouse
):
    published_rows = run_reference_query(
        odd_network, "poll_publish_messages"
    ).to_pylist()
    expected_daily = run_reference_query(
        write_input_file(tmp_path, "raw_measurements", published_rows), "agg_city_daily"
    )
    scores_df = run_with_failures(
        lambda: ingestion.poll_to_risk_scores(spark, odd_network, warehouse.path),
        at_write=1,
        while_moving=False,
    )
    assert_tables_equal(
        scores_df,
        expected_daily.filter(pc.field("parameter") == "pm25").select(
            scores_df.columns
        ),
    )
