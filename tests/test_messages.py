"""Compare the JSON decoder with Python's parser. The corrupted payloads are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from plumeline.quality.feed import detect_schema_drift
from plumeline.queries.ingestion import replay_raw_as_messages
from plumeline.schemas import RAW
from tests.odd_network import make_edge_case_messages
from tests.rows import time_at, make_df, make_message, payload, collect_records, values

_TOKENS = [
    *(
        "0",
        "-0",
        "007",
        "1.0",
        "1e2",
        "1E+2",
        "1.",
        ".5",
        "+1",
        "1e999",
        "NaN",
        "-Infinity",
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), "1" * 60, "0.1234567890123456789"),
    *(
        '"12"',
        '" 12"',
        '"12\\n"',
        '"0x1F"',
        '"1d"',
        '"NaN"',
        '"Infinity"',
        '"-1.5e-3"',
        '""',
    ),
    *(
        "true",
        "null",
        '"null"',
        "[]",
        '["a"]',
        "{}",
        '{"a":1,"a":2}',
        '"\\u00b5\\/"',
        '"\\x"',
    ),
    *('"a\tb"', '"\\"Infinity\\""', '"' + "\\n long" * 5000 + '"'),
    *(
        '"2025-02-10"',
        '"2025-02-30T07:00:00Z"',
        '"2025-02-10T25:00:00Z"',
        '"2025-02-10T07:00Z"',
    ),
    *(
        '"2025-02-10T07:00:00.5-0330"',
        '"2025-02-10T07:00:00.123456789Z"',
        '"2025-02-10T07:00"',
    ),
    *(
        '"2025-02-10T07:00:00+01"',
        '"2025-02-10T07:00:00 UTC"',
        '"2025-02-10T07:00:00+99:00"',
    ),
]


def make_edge_case_payloads() -> list[str | None]:
    payloads = [message["payload"] for message in make_edge_case_messages()]
    for name in ("city", "sensor_id", "value", "measured_at", "extra"):
        for token in _TOKENS:
            text = payload(**{name: "?"}).replace('"?"', token)
            payloads += [text, f" {text}\n", f'{text[:-1]}, "{name}": null}}']
    payloads += [
        '{"value": 1}, {"_seal": "0"}]}',
        '{"value": 1},{"value": 2}',
        '{"v\\u0061lue": 1}',
    ]
    rng = random.Random(5)
    for _ in range(2000):
        text = payload()
        position = rng.randrange(len(payload()) + 1)
        inserted = rng.choice(["", *'{}[]",:\\0.e-\n'])
        payloads.append(
            text[:position] + inserted + text[position + rng.randrange(2) :]
        )
    return payloads


def parse_strict_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def cast_json_value(value: object, type_name: str) -> object:
    """Cast a JSON value to the column type, raising ValueError if it is incompatible."""
    is_string = isinstance(value, str)
    if value is None or (type_name == "string" and is_string):
        return value
    if (
        type_name in ("long", "double")
        and is_string
        and re.fullmatch(r"[-+\d.eE]+", value)
    ):
        value = json.loads(value)
    if type_name == "long" and type(value) is int and -(2**63) <= value < 2**63:
        return value
    if type_name == "double" and type(value) in (int, float):
        return float(value)
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    )
    if (
        type_name == "timestamp"
        and is_string
        and re.fullmatch(timestamp_pattern, value)
    ):
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    raise ValueError(value)


def decode(text: str | None) -> tuple[str | None, dict | None]:
    fields = parse_strict_json_object(text)
    if fields is None:
        return "malformed" if (text or "").strip(" \t\r\n") else "tombstone", None
    try:
        row = {
            f.name: cast_json_value(fields.get(f.name), f.dataType.typeName())
            for f in RAW
        }
    except ValueError:
        return "bad_type", None
    return ("no_value" if row["value"] is None else None), row


def make_messages_df(spark, payloads):
    return make_df(
        spark, (make_message(*entry) for entry in enumerate(payloads)), "topic_messages"
    )


def test_schema_drift_matches_strict_parser(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}
    fields = (
        item
        for text in make_edge_case_payloads()
        for item in (parse_strict_json_object(text) or {}).items()
    )
    expected = Counter((name, json_types[type(value)]) for name, value in fields)
    drift = collect_records(
        detect_schema_drift(make_messages_df(spark, make_edge_case_payloads()))
    )
    assert {
        (row["field_name"], row["json_type"]): row["messages"] for row in drift
    } == expected
