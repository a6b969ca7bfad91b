"""Test the models' business rules on small datasets."""

import hashlib
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from plumeline.analytics.frost import build_celsius_pairs
from plumeline.models import marts
from plumeline.models.facts import measurement_facts
from plumeline.models.staging import stage
from plumeline.models.star import DerivedStar
from plumeline.quality.deliveries import compact
from plumeline.schemas import RAW
from plumeline.sources.inputs import Inputs
from tests.compare import assert_tables_equal, run_reference_query
from tests.rows import time_at, make_delivery, make_df, values


def make_star(spark, *rows: dict) -> DerivedStar:
    return DerivedStar(make_df(spark, rows))


def make_daily_delivery(day: int, value: float, **overrides) -> dict:
    return make_delivery(measured_at=time_at(days=day), value=value, **overrides)


def make_city_delivery(city_id: int, value: float, **overrides) -> dict:
    return make_delivery(
        city=f"C{city_id}",
        location_id=city_id,
        sensor_id=city_id,
        value=value,
        **overrides,
    )


def test_deduplicates_by_latest_ingestion_then_highest_value(spark):
    star = make_star(
        spark,
        make_delivery(ingested_at=None, value=99.0),
        make_delivery(ingested_at=time_at(10), value=50.0),
        make_delivery(ingested_at=time_at(11), value=6.0),
        make_delivery(
            ingested_at=time_at(11), value=7.0, parameter="\xa0PM25\t", city=None
        ),
        make_delivery(ingested_at=time_at(11), value=7.0, city="Birch"),
    )
    assert values(star.staged, "parameter", "value", "city") == [("pm25", 7.0, "Birch")]


def test_staging_drops_invalid_deliveries_and_sub_zero_temperatures(spark):
    star = make_star(
        spark,
        *(
            make_delivery(value=value)
            for value in (None, -0.1, math.nan, math.inf, 0.0)
        ),
        make_delivery(sensor_id=None),
        make_delivery(measured_at=None),
        make_delivery(parameter="temperature", value=-5.0),
    )
    assert values(star.staged, "value") == [0.0]


def test_deliveries_with_null_parameter_share_deduplication_key(spark):
    star = make_star(
        spark,
        *(
            make_delivery(parameter=None, sensor_id=sensor_id)
            for sensor_id in (3, 1, 2)
        ),
    )
    assert values(star.staged, "sensor_id", "measurement_id") == [(1, None)]


def test_large_and_negative_sensor_ids_do_not_collide(spark):
    ids = [-(2**63), -1, 0, 2**20, 2**44, 2**63 - 1]
    assert (
        values(
            make_star(spark, *(make_delivery(sensor_id=n) for n in ids)).staged,
            "sensor_id",
        )
        == ids
    )


def test_surrogate_key_formats_timestamp_in_utc(spark):
    formatted_times = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): "1969-12-31 23:59:59.500+00",
        time_at(7): "2025-02-10 07:00:00+00",
        time_at(7) + timedelta(microseconds=120): "2025-02-10 07:00:00.000120+00",
    }
    staged_df = make_star(
        spark, *(make_delivery(measured_at=time) for time in formatted_times)
    ).staged
    assert values(
        staged_df, "measured_at", "measured_date", "measured_hour", "measurement_id"
    ) == [
        (
            time,
            time.date(),
            time.hour,
            hashlib.md5(f"100|{text}|pm25".encode()).hexdigest(),
        )
        for time, text in formatted_times.items()
    ]


def test_location_dimension_uses_lowest_sorting_attributes_after_deduplication(spark):
    star = make_star(
        spark,
        make_delivery(city="Aspen", ingested_at=time_at(8)),
        make_delivery(city="Cedar"),
        make_delivery(city="Birch", sensor_id=2),
        make_delivery(city="Alder", sensor_id=3, location_name=None),
        make_delivery(location_id=None, sensor_id=4),
    )
    assert values(star.locations, "city", "coordinates") == [("Birch", "10.5, 20.25")]
    assert values(star.facts, "city") == [None, "Birch", "Birch", "Birch"]


def test_unknown_parameters_default_to_pollutants_with_same_display_name(spark):
    star = make_star(
        spark,
        *(make_delivery(parameter=name) for name in (None, "humidity", "so2", "ufp")),
    )
    assert values(
        star.pollutants, "display_name", "category", "who_threshold", "is_pollutant"
    ) == [
        (None, "Other", None, True),
        ("Humidity", "Meteorological", None, False),
        ("Sulfur Dioxide", "Sulfur Compounds", 40.0, True),
        ("ufp", "Other", None, True),
    ]


def test_second_unit_causes_fact_join_fanout_unless_strict(spark):
    star = make_star(
        spark,
        make_delivery(parameter="o3", value=70.0),
        make_delivery(parameter="o3", value=10.0, unit=None, sensor_id=2),
    )
    strict_df = measurement_facts(
        star.staged, star.locations, star.pollutants, strict=True
    )
    assert (star.facts.count(), strict_df.count()) == (4, 2)
    metric_columns = (
        "measurement_count",
        "hours_exceeding_who",
        "avg_value",
        "stddev_value",
    )
    assert values(star.daily(), *metric_columns) == [(4, 2, 40.0, 34.64)]


def test_exceedance_requires_value_strictly_above_threshold(spark):
    star = make_star(
        spark,
        make_daily_delivery(0, 15.0),
        make_daily_delivery(1, 15.01),
        make_daily_delivery(2, 3.0, parameter="co"),
    )
    assert values(
        star.facts, "value", "exceeds_who_threshold", "who_exceedance_ratio"
    ) == [
        (3.0, False, None),
        (15.0, False, 1.0),
        (15.01, True, 1.0),
    ]


def test_ratios_round_half_away_from_zero(spark):
    def compute_expected_ratio(value: float) -> float:
        pre_rounded = Decimal(repr(value / 60)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return float(pre_rounded.quantize(Decimal("0.01"), ROUND_HALF_UP))

    rng = random.Random(0)
    concentrations = [n / 10 for n in range(3000)] + [
        10 ** rng.uniform(-3, 17) for _ in range(3000)
    ]
    rows = (
        make_delivery(parameter="o3", sensor_id=n, value=value)
        for n, value in enumerate(concentrations)
    )
    actual = values(make_star(spark, *rows).facts, "value", "who_exceedance_ratio")
    assert actual == [
        (value, compute_expected_ratio(value)) for value in sorted(concentrations)
    ]


def test_risk_score_uses_unrounded_mean_of_pm25_only(spark):
    means = (15.0, 15.001, 35.0, 55.0, 150.0, 250.0, 250.5)
    rows = (make_daily_delivery(day, mean) for day, mean in enumerate(means))
    daily_df = make_star(
        spark, *rows, make_daily_delivery(0, 1.0, parameter="pm10")
    ).daily()
    assert values(
        daily_df, "avg_value", "risk_score", "risk_label", "stddev_value"
    ) == [
        (1.0, None, None, None),
        (15.0, 1, "Good", None),
        (15.0, 2, "Moderate", None),
        (35.0, 2, "Moderate", None),
        (55.0, 3, "Unhealthy for Sensitive Groups", None),
        (150.0, 4, "Unhealthy", None),
        (250.0, 5, "Very Unhealthy", None),
        (250.5, 6, "Hazardous", None),
    ]


def test_stddev_avoids_catastrophic_cancellation(spark):
    rows = (
        make_delivery(location_id=n % 2, sensor_id=n, value=1e9 + n) for n in range(5)
    )
    assert values(make_star(spark, *rows).daily(), "stddev_value") == [1.58]


def test_ties_share_rank_and_leave_gaps(spark):
    daily_df = make_star(
        spark,
        make_city_delivery(1, 50.0),
        make_city_delivery(2, 50.0),
        make_city_delivery(3, 40.0),
    ).daily()
    assert values(marts.rank_cities(daily_df, date(2025, 3, 1)), "pollution_rank") == [
        1,
        1,
        3,
    ]


def test_ranking_uses_30_day_lookback_and_alphabetically_last_label(spark):
    daily_df = make_star(
        spark,
        make_daily_delivery(-31, 1.0),
        make_daily_delivery(-30, 20.0),
        make_daily_delivery(5, 300.0),
    ).daily()
    summary_df = marts.summarize_city_pm25(daily_df, time_at().date())
    assert values(summary_df, "days_with_data", "current_risk_label") == [
        (2, "Moderate")
    ]


def test_ranking_date_defaults_to_today():
    assert marts.get_ranking_start_date(None) == datetime.now(UTC).date() - timedelta(
        days=30
    )


def test_moving_averages_skip_missing_days(spark):
    star = make_star(
        spark,
        make_daily_delivery(1, 10.0),
        make_daily_delivery(2, 20.0),
        make_daily_delivery(5, 30.0),
        make_daily_delivery(9, 4.0),
    )
    columns = (
        "measured_date",
        "moving_avg_3d",
        "moving_avg_7d",
        "day_over_day_change",
        "trend",
    )
    assert [
        row[1:] for row in values(marts.moving_averages(star.daily()), *columns)
    ] == [
        (10.0, 10.0, None, "Stable"),
        (15.0, 15.0, 10.0, "Worsening"),
        (20.0, 20.0, 10.0, "Worsening"),
        (18.0, 16.0, -26.0, "Improving"),
    ]


def test_hourly_pairs_require_both_parameters(spark):
    star = make_star(
        spark,
        make_delivery(value=30.0, measured_at=time_at(7.5)),
        make_delivery(parameter="temperature", value=4.0),
        make_delivery(parameter="temperature", value=6.0, measured_at=time_at(8)),
    )
    pairs_df = marts.hourly_pairs(star.staged, star.locations)
    assert values(pairs_df, "measured_hour", "temperature", "pm25_value") == [
        (7, 4.0, 30.0)
    ]


def test_celsius_pairs_keep_sub_zero_temperatures_and_drop_error_codes(spark):
    temperatures = [
        (-4.0, "c"),
        (14.0, " F"),
        (-999.0, "c"),
        (-999.0, "f"),
        (50.0, None),
    ]
    rows = [
        make_delivery(
            parameter="Temperature", sensor_id=sensor_id, value=value, unit=unit
        )
        for sensor_id, (value, unit) in enumerate(temperatures)
    ]
    raw_df = make_df(
        spark, [*rows, make_delivery(), make_delivery(value=-1.0, sensor_id=9)]
    )
    pairs_df = build_celsius_pairs(
        raw_df, DerivedStar(raw_df).readings("pm25"), DerivedStar(raw_df).locations
    )
    assert values(pairs_df, "temperature", "pm25_value") == [
        (pytest.approx(-7.0), 10.0)
    ]


def test_raw_table_compaction_preserves_staged_readings(spark, odd_network):
    compacted_df = compact(Inputs(spark, odd_network).read("raw_measurements"))
    raw_df = compacted_df.withColumnRenamed("last_ingested_at", "ingested_at").select(
        *RAW.names
    )
    assert_tables_equal(
        stage(raw_df), run_reference_query(odd_network, "stg_measurements")
    )
