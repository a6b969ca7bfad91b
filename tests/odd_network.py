"""A synthetic sensor network with far more edge cases than real data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import (
    time_at,
    make_delivery,
    write_input_file,
    make_message,
    payload,
    make_response,
    make_sensor,
    make_station,
)

CITIES = [
    {"city": "Alder", "lat": 10.0, "lon": 20.0, "country": "XA"},
    {"city": "Alder", "lat": -40.0, "lon": -60.0, "country": "XB"},
    {"city": "Ébène", "lat": 10.1, "lon": 20.2, "country": "XA"},
    {"city": "Dateline", "lat": -17.0, "lon": 179.99, "country": "XC"},
    {"city": "Polar", "lat": 89.95, "lon": 5.0, "country": "XD"},
    {"city": "Nowhere", "lat": 95.0, "lon": 0.0, "country": "XD"},
]

_SPELLINGS = {
    "pm25": ["pm25", " PM25\t", "\xa0pm25\u3000"],
    "temperature": ["temperature", "Temperature"],
    "humidity": ["humidity"],
    "o3": ["o3", "O3 "],
    "ufp": ["ufp", " "],
}


def make_edge_case_stations() -> list[dict]:
    rng = random.Random(1)
    stations = []
    for city_index, city in enumerate(CITIES[:5]):
        for station_index in range(14 if city_index == 0 else 4):
            latitude = min(90.0, city["lat"] + rng.uniform(-0.06, 0.06))
            longitude = (city["lon"] + rng.uniform(-0.06, 0.06) + 180) % 360 - 180
            at_city_centre = station_index % 3 == 0
            coordinates = (
                (city["lat"], city["lon"]) if at_city_centre else (latitude, longitude)
            )
            stations.append(
                make_station(100 * city_index + station_index, *coordinates)
            )
    collinear_stations = [
        make_station(600 + step, 0.0, 0.004 * step) for step in range(12)
    ]
    invalid_stations = [
        make_station(700, None, 20.0),
        make_station(701, math.nan, 20.0),
        make_station(702, 10.0, 380.0),
    ]
    return [
        *stations,
        *collinear_stations,
        *invalid_stations,
        make_station(703, 0, 0) | {"coordinates": None, "name": None},
    ]


def make_edge_case_deliveries() -> list[dict]:
    """Return nine days of shuffled readings with duplicates, ties, revisions, gaps and nulls."""
    rng = random.Random(2)
    rows = []
    for station in make_edge_case_stations():
        city_index, station_index = divmod(station["location_id"], 100)
        if city_index > 4 or station_index > 3:
            continue
        station_fields = {
            "city": CITIES[city_index]["city"],
            "country_code": None if city_index == 3 else CITIES[city_index]["country"],
            "location_id": station["location_id"],
            "location_name": station["name"],
            **station["coordinates"],
        }
        parameters = ["pm25", "pm25", *_SPELLINGS] if station_index == 0 else ["pm25"]
        for index, parameter in enumerate(parameters):
            series_fields = station_fields | {
                "sensor_id": (station["location_id"] * 10 + index) * (-1) ** city_index
            }
            rows += _make_series(
                rng, series_fields, parameter, level=25 * city_index + 20
            )
    rng.shuffle(rows)
    return rows


def _make_series(
    rng: random.Random, series_fields: dict, parameter: str, level: float
) -> list[dict]:
    rows = []
    measured_at = time_at(rng.randrange(30))
    value = 0.0
    flatline_start = time_at(rng.randrange(400))
    while measured_at < time_at(days=9):
        if not flatline_start <= measured_at < flatline_start + timedelta(hours=30):
            value = round(
                level * rng.uniform(0.3, 1.7) * (1 + measured_at.day % 3),
                rng.choice([0, 2]),
            )
        for _ in range(rng.choice([1, 1, 2, 3])):
            row = make_delivery(
                **series_fields,
                parameter=rng.choice(_SPELLINGS[parameter]),
                measured_at=measured_at,
                ingested_at=time_at(
                    ((measured_at - time_at()) // timedelta(hours=4) + rng.randrange(7))
                    * 4
                ),
                value=value,
                unit=(
                    rng.choice(["µg/m³", " PPB", "ppm"])
                    if parameter == "o3"
                    else "µg/m³"
                ),
            )
            rows.append(_corrupt_row(rng, row) if rng.random() < 0.15 else row)
        step_hours = rng.choices([1, 0.25, 3, 6, 7, 50], [170, 15, 6, 2, 2, 1])[0]
        measured_at += timedelta(
            hours=step_hours, microseconds=rng.choices([0, 1, 1000], [300, 1, 1])[0]
        )
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    corruptions = [{name: None} for name in row] + [
        {"value": rng.choice([math.nan, math.inf, -999.0, -0.0, 0.0, 5000.0])},
        {"value": row["value"] + 1},
        {"city": "Zeder"},
        {"location_name": 'Wharf "\U0001f32b"\n'},
        {"location_id": 900, "city": None},
    ]
    return row | rng.choice(corruptions)


def make_edge_case_messages() -> list[dict]:
    rng = random.Random(3)
    topics = ["readings_raw"] * 6 + ["readings.raw", "3p-feed", "readings.corrections"]
    messages = []
    for offset, row in enumerate(make_edge_case_deliveries()[:1500]):
        if row["ingested_at"] and rng.random() < 0.3:
            row["ingested_at"] += timedelta(days=20)
        text = payload(**row)
        variants = [
            *(
                None,
                "",
                " \n",
                "null",
                "{}",
                "7",
                "gateway timeout",
                text[:-5],
                f"[{text}]",
            ),
            *(text + "x", text + text, text.replace('"', "'"), text[:-1] + ",}"),
            text[:-1] + ', "value": 3.5, "value": 4.5}',
            json.dumps(row, default=datetime.isoformat, indent=1, sort_keys=True),
            payload(**row | {"sensor_id": "77", "value": "1e1"}),
            payload(**row | {"measured_at": "2025-02-11T05:30:00+05:30"}),
            payload(**row | {"measured_at": "2025-02-11T05:00:00"}),
            payload(**row | {rng.choice(list(row)): rng.choice([True, [], 1.5, "x"])}),
            payload(
                **row | {"note": rng.choice([1, "a", {"b": [2]}, None]), "Mixed": False}
            ),
        ]
        messages.append(
            make_message(
                500 + offset // 3,
                rng.choice(variants) if rng.random() < 0.4 else text,
                topic=rng.choice(topics),
                partition_id=offset % 3,
                sent_at=time_at(rng.uniform(0, 5)),
                msg_key=rng.choice(
                    [None, "k", "K", *(f"{n}|2025-02-1{n}|o3" for n in range(9))]
                ),
            )
        )
    return messages


def make_edge_case_sensors() -> list[dict]:
    parameters = ["pm25", "o3", "PM25", None, "pm25", "temperature"]
    location_ids = [station["location_id"] for station in make_edge_case_stations()] + [
        999
    ]
    sensors = [
        make_sensor(3 * loc_id + n, loc_id, parameters[(loc_id + n) % 6])
        for loc_id in location_ids
        for n in range(2)
    ]
    return [*sensors[2:], make_sensor(5000, 1) | {"parameter": None}]


def make_edge_case_responses() -> list[dict]:
    rng = random.Random(4)
    reading_values = [None, math.nan, -1.0, *range(5, 200, 13)]
    overrides = [
        *[{}] * 5,
        *[{"status": 429, "meta": None, "results": None}] * 2,
        *({"meta": {"found": ">1000"}}, {"meta": {"found": "99"}}, {"results": [None]}),
    ]
    responses = []
    for sensor in make_edge_case_sensors():
        for polled_at, page in ((time_at(24), 1), (time_at(30), 1), (time_at(30), 2)):
            timestamps = [
                (polled_at - timedelta(hours=h)).isoformat()
                for h in (-1, 0, 7, 13, 19, 20)
            ]
            timestamps += [None, "soon", "2025-02-10", "2025-02-10T23:00:00"]
            for attempt in range(1, rng.choice([2, 2, 3, 4])):
                num_results = rng.randrange(9)
                results = [
                    (rng.choice(reading_values), rng.choice(timestamps))
                    for _ in range(num_results)
                ]
                request = {"polled_at": polled_at, "page": page, "attempt": attempt}
                response = make_response(
                    sensor["sensor_id"], results, **request
                ) | rng.choice(overrides)
                responses += [response] * rng.choice([1, 1, 2])
    return responses


def write_edge_case_dataset(input_dir: Path) -> str:
    write_input_file(input_dir, "cities", CITIES)
    write_input_file(input_dir, "stations", make_edge_case_stations())
    write_input_file(input_dir, "sensors", make_edge_case_sensors())
    write_input_file(input_dir, "measurement_pages", make_edge_case_responses())
    write_input_file(input_dir, "topic_messages", make_edge_case_messages())
    return write_input_file(input_dir, "raw_measurements", make_edge_case_deliveries())
