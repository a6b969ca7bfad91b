"""Test reports and audits on small datasets against hand-calculated results."""

import math
import random
from datetime import date
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from plumeline.analytics.geography import compare_with_neighbours
from plumeline.functions.clock import midnight, today
from plumeline.operators import spatial
from plumeline.operators.kernels import compute_slope_statistics
from plumeline.queries import audits, models, reports
from tests.rows import (
    time_at,
    make_delivery,
    write_input_file,
    make_message,
    payload,
    values,
)
from tests.test_operators import haversine_km


@pytest.fixture
def landed(tmp_path):
    return lambda *rows: write_input_file(tmp_path, "raw_measurements", rows)


def daily(values_by_day: dict[int, float], **overrides) -> list[dict]:
    return [
        make_delivery(measured_at=time_at(days=day), value=v, **overrides)
        for day, v in values_by_day.items()
    ]


def make_hourly_deliveries(values_by_hour: dict[int, float], **overrides) -> list[dict]:
    return [
        make_delivery(measured_at=time_at(hour), value=v, **overrides)
        for hour, v in values_by_hour.items()
    ]


def test_station_with_two_cities_in_one_poll_is_contested(spark, landed):
    conflicting_rows = [make_delivery(), make_delivery(), make_delivery(city="Birch")]
    input_dir = landed(
        *conflicting_rows,
        *make_hourly_deliveries({8: 1.0, 9: 1.0}),
        make_delivery(location_id=2, sensor_id=2)
    )
    result_df = audits.contested_stations(spark, input_dir)
    assert values(
        result_df, "location_id", "city", "readings", "share", "is_credited"
    ) == [
        (1, "Alder", 3, 0.75, True),
        (1, "Birch", 1, 0.25, False),
    ]


def test_feed_freshness_reports_gap_after_feed_resumes(spark, landed, tmp_path):
    location = {"lat": 0.0, "lon": 0.0, "country": "XA"}
    write_input_file(
        tmp_path, "cities", [{"city": name, **location} for name in ("Alder", "Birch")]
    )
    timestamps = [time_at(0), time_at(20), time_at(20, days=18)]
    input_dir = landed(
        *(make_delivery(measured_at=ts, ingested_at=ts) for ts in timestamps)
    )
    result_df = audits.city_feed_freshness(spark, input_dir, date(2025, 3, 1))
    assert values(result_df, "city", "status", "hours_behind", "gaps", "gap_hours") == [
        ("Alder", "fresh", 4.0, 1, 18 * 24.0),
        ("Birch", "silent", None, 0, 0.0),
    ]


def test_minus_one_degree_is_valid_only_with_adjacent_cold_readings(spark, landed):
    celsius = {"parameter": "temperature", "unit": "c", "sensor_id": 7}
    warm = {0: 12.0, 1: -1.0, 2: 11.0}
    cold = {47: -3.0, 48: -1.0, 49: -1.0, 50: 0.5}
    rows = make_hourly_deliveries(warm | cold | {200: -1.0}, **celsius)
    rows += make_hourly_deliveries({2: -1.0}, **celsius, ingested_at=time_at(13))
    rows += make_hourly_deliveries(
        {100: 50.0, 101: -1.0}, **celsius | {"unit": "f", "sensor_id": 8}
    )
    input_dir = landed(*rows, *make_hourly_deliveries(dict.fromkeys(range(201), 9.0)))
    pairs_df = reports.temperature_pm25_pairs_celsius(spark, input_dir)
    actual = values(pairs_df, "measured_date", "measured_hour", "temperature")
    assert [row[2] for row in actual] == pytest.approx([12, 11, -3, -1, -1, 0.5, 10])


def test_query_date_defaults_to_today(spark, landed):
    input_dir = landed(
        make_delivery(value=99.0), make_delivery(measured_at=midnight(today()))
    )
    assert values(models.city_ranking(spark, input_dir), "avg_pm25_30d") == [10.0]


def test_registry_audit_returns_first_finding_per_station(spark, landed, tmp_path):
    def make_station(location_id: int, name: str, latitude: float | None) -> dict:
        coordinates = {"latitude": latitude, "longitude": 20.25}
        return {"location_id": location_id, "name": name, "coordinates": coordinates}

    registry = [
        (1, "Mill Lane", 10.5),
        (2, "Mill", 10.5),
        (3, "Mill", 10.51),
        (4, "Mill", None),
    ]
    write_input_file(tmp_path, "stations", [make_station(*row) for row in registry])
    input_dir = landed(
        *(make_delivery(location_id=n, sensor_id=n) for n in range(1, 6))
    )
    assert values(
        audits.station_registry_audit(spark, input_dir), "location_id", "finding"
    ) == [
        (2, "renamed"),
        (3, "moved"),
        (4, "no_position"),
        (5, "unregistered"),
    ]


def test_reconciliation_counts_missing_and_duplicate_rows(spark, landed, tmp_path):
    published = [(12, 1), (13, 1), (13, 2), (13, 2), (14, 1)]
    payloads = [
        payload(ingested_at=time_at(hour), sensor_id=sensor_id)
        for hour, sensor_id in published
    ]
    write_input_file(
        tmp_path,
        "topic_messages",
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    input_dir = landed(
        *(
            make_delivery(ingested_at=time_at(hour), sensor_id=1)
            for hour in (12, 13, 13, 15)
        )
    )
    assert values(audits.sink_reconciliation(spark, input_dir)) == [
        (time_at(12), 1, 1, 0, 0, "match"),
        (time_at(13), 3, 2, 2, 1, "differs"),
        (time_at(14), 1, 0, 1, 0, "not_loaded"),
    ]


def test_poll_yield_distinguishes_new_duplicate_and_late_readings(spark, landed):
    second_poll = make_hourly_deliveries(
        {7: 1.0, 8: 1.0, 28: 1.0}, ingested_at=time_at(27)
    )
    input_dir = landed(
        make_delivery(),
        make_delivery(city="Birch"),
        make_delivery(value=-1.0),
        *second_poll
    )
    assert values(audits.poll_yield(spark, input_dir)) == [
        (time_at(12), 2, 2, 1, 1, 0),
        (time_at(27), 3, 1, 3, 2, 2),
    ]


def test_spike_score_is_robust_z_score_within_day(spark, landed):
    values_by_hour = dict(enumerate([9.0, 11.0] * 5 + [10.0, 10.0, 50.0]))
    sparse_sensor_rows = make_hourly_deliveries({0: 1.0, 1: 2.0, 2: 900.0}, sensor_id=2)
    result_df = audits.sensor_spikes(
        spark, landed(*make_hourly_deliveries(values_by_hour), *sparse_sensor_rows)
    )
    assert values(result_df, "measured_at", "day_median", "day_mad", "score") == [
        (time_at(12), 10.0, 1.0, pytest.approx(40 / 1.4826))
    ]


def test_gap_fill_interpolates_only_gaps_up_to_three_hours(spark, landed):
    result_df = reports.hourly_gap_fill(
        spark, landed(*make_hourly_deliveries({22: 10.0, 26: 30.0, 31: 5.0}))
    )
    assert values(result_df, "hour_start", "pm25", "is_filled") == [
        (time_at(22), 10.0, False),
        (time_at(23), 15.0, True),
        (time_at(24), 20.0, True),
        (time_at(25), 25.0, True),
        (time_at(26), 30.0, False),
        (time_at(31), 5.0, False),
    ]


def test_weekly_kpi_is_compared_with_exactly_seven_days_earlier(spark, landed):
    input_dir = landed(*daily({0: 10.0, 3: 20.0, 7: 60.0, 12: 500.0}))
    result_df = reports.dashboard_kpi_7d(spark, input_dir, time_at(days=9).date())
    columns = "age_days", "moving_avg_7d", "who_ratio_7d", "change_7d", "trend"
    assert values(result_df, *columns) == [(2, 30.0, 2.0, 20.0, "Worsening")]


def test_station_deviating_from_neighbour_median_is_suspect(spark, landed):
    stations = {
        1: (179.95, 10.0),
        2: (179.95, 20.0),
        3: (-179.95, 90.0),
        4: (179.0, 10.0),
    }
    rows = [
        make_delivery(location_id=n, sensor_id=n, longitude=longitude, value=value)
        for n, (longitude, value) in stations.items()
    ]
    result_df = reports.station_neighbour_check(spark, landed(*rows))
    assert values(
        result_df, "location_id", "neighbours", "neighbour_median", "is_suspect"
    ) == [
        (1, 2, 55.0, True),
        (2, 2, 50.0, True),
        (3, 2, 15.0, True),
    ]


def test_dense_area_is_split_across_partitions_and_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "_ASKING_BLOCK", 16)
    monkeypatch.setattr(spatial, "_OFFERED_BLOCK", 100)
    rng = random.Random(0)
    points = [(48 + rng.uniform(0, 0.4), 11 + rng.uniform(0, 0.4)) for _ in range(400)]
    points += points[:1] * 200
    rows = [
        (n, date(2025, 2, 1), float(rng.randrange(90)), *point)
        for n, point in enumerate(points)
    ]
    schema = (
        "location_id long, measured_date date, avg_pm25 double, lat double, lon double"
    )
    station_days_df = spark.createDataFrame(rows, schema)
    neighbour_values = [
        [
            other[2]
            for other in rows
            if other != row and haversine_km(row[3:], other[3:]) <= 25
        ]
        for row in rows
    ]
    result_df = compare_with_neighbours(station_days_df)
    assert values(result_df, "location_id", "neighbours", "neighbour_median") == [
        (location_id, len(pm25_values), median(pm25_values))
        for location_id, pm25_values in enumerate(neighbour_values)
    ]
    middle_values_df = spatial.find_middle_values_nearby(
        station_days_df.selectExpr("*", "0 AS day"), "avg_pm25", "day", 25
    )
    assert middle_values_df.selectExpr("spark_partition_id()").distinct().count() == 4


def test_risk_history_tracks_late_readings_revisions_and_city_changes(spark, landed):
    def make_delivery_at(ingest_hour: int, value: float, **overrides) -> dict:
        return make_delivery(ingested_at=time_at(ingest_hour), value=value, **overrides)

    birch_station = {"location_id": 2, "city": "Birch"}
    input_dir = landed(
        make_delivery_at(12, 10.0),
        make_delivery_at(13, 12.0, sensor_id=2),
        make_delivery_at(14, 1e300, sensor_id=2),
        make_delivery_at(15, 30.01, sensor_id=2),
        make_delivery_at(16, 10.0, **birch_station),
        make_delivery_at(16, 10.0, **birch_station, sensor_id=2),
        make_delivery(ingested_at=None, sensor_id=3, value=500.0),
    )
    history_df = reports.risk_score_history(spark, input_dir).drop(
        "measured_date", "country_code"
    )
    assert values(history_df) == [
        ("Alder", 1, time_at(12), time_at(14), 1, 10.0, 1),
        ("Alder", 2, time_at(14), time_at(15), 2, pytest.approx(5e299), 6),
        ("Alder", 3, time_at(15), time_at(16), 2, 20.01, 2),
        ("Alder", 4, time_at(16), None, 0, None, None),
        ("Birch", 1, time_at(16), None, 2, 10.0, 1),
    ]


def test_long_term_trend_is_robust_to_single_outlier(spark, landed):
    falling_values = {day: 40.0 - day / 2 for day in range(0, 20, 2)} | {19: 400.0}
    flat_rows = daily({0: 5.0, 1: 5.0}, parameter="o3")
    input_dir = landed(
        *daily(falling_values), *flat_rows, make_delivery(parameter="co")
    )
    result_df = reports.city_long_term_trend(spark, input_dir).drop(
        "city", "country_code"
    )
    assert values(result_df) == [
        ("co", 1, None, 0, 0.0, "Stable"),
        ("o3", 2, 0.0, 0, 0.0, "Stable"),
        ("pm25", 11, -0.5, -35, pytest.approx(-34 / math.sqrt(165)), "Improving"),
    ]


@pytest.mark.parametrize("points", [2, 3, 60, 61, 62])
@pytest.mark.parametrize("levels", [2, 1000])
def test_median_slope_is_exact_with_small_memory_budget(points, levels):
    rng = np.random.default_rng(points)
    times = np.cumsum(rng.integers(1, 4, points))
    means = rng.integers(levels, size=points) / 4
    pairs = combinations(range(points), 2)
    slopes = [(means[j] - means[i]) / (times[j] - times[i]) for i, j in pairs]
    assert compute_slope_statistics(times, means, budget=50) == (
        median(slopes),
        np.sign(slopes).sum(),
    )
