"""Tests that sketch-based estimates stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from plumeline.queries.audits import approx_distinct_readings
from plumeline.queries.reports import (
    approx_daily_percentiles,
    approx_window_percentiles,
)
from tests.compare import assert_tables_equal, run_reference_query
from tests.odd_network import make_edge_case_deliveries
from tests.rows import time_at, make_delivery, write_input_file, collect_records


def make_skewed_deliveries() -> list[dict]:
    """Return the edge-case rows plus enough rows for one station to make the sketches lossy."""
    samples = np.random.default_rng(0).lognormal(3, 1, 90_000)
    skewed_rows = (
        make_delivery(
            sensor_id=10**6 + n // 2,
            measured_at=time_at(days=(0, 30, 31)[n % 3]),
            value=value,
        )
        for n, value in enumerate(samples)
    )
    return [*make_edge_case_deliveries(), *skewed_rows]


@pytest.fixture(scope="module")
def crowded_network(tmp_path_factory) -> str:
    return write_input_file(
        tmp_path_factory.mktemp("crowded"), "raw_measurements", make_skewed_deliveries()
    )


def assert_quantile_ranks(
    row: dict, quantiles: dict[str, float], group_values: list[float], rank_error: float
) -> None:
    samples = np.array(group_values)
    assert row["readings"] == len(samples)
    estimates = [samples.min(), *(row[name] for name in quantiles), samples.max()]
    assert estimates == sorted(estimates)
    for name, probability in quantiles.items():
        assert (samples < row[name]).mean() <= probability + rank_error
        assert (samples <= row[name]).mean() >= probability - rank_error


def test_daily_percentile_rank_error_is_within_one_percent(spark, crowded_network):
    key_columns = ("measured_date", "city", "country_code", "parameter")
    groups = defaultdict(list)
    for reading in run_reference_query(crowded_network, "placed_readings").to_pylist():
        if reading["parameter"] not in ("temperature", "humidity"):
            groups[tuple(map(reading.get, key_columns))].append(reading["value"])
    for row in collect_records(approx_daily_percentiles(spark, crowded_network)):
        group_values = groups.pop(tuple(map(row.get, key_columns)))
        assert_quantile_ranks(
            row, {"median_value": 0.5, "p95_value": 0.95}, group_values, 0.01
        )
    assert not groups


def test_window_percentiles_cover_current_and_preceding_30_days(spark, crowded_network):
    daily_values = defaultdict(list)
    for reading in run_reference_query(crowded_network, "placed_readings").to_pylist():
        if reading["parameter"] == "pm25" and reading["country_code"]:
            daily_values[reading["country_code"], reading["measured_date"]].append(
                reading["value"]
            )
    estimates = collect_records(approx_window_percentiles(spark, crowded_network))
    assert sorted((row["country_code"], row["as_of"]) for row in estimates) == sorted(
        daily_values
    )
    for row in estimates:
        window_keys = [
            (row["country_code"], row["as_of"] - timedelta(days=lag))
            for lag in range(31)
        ]
        window_values = [
            value for key in window_keys for value in daily_values.get(key, ())
        ]
        assert_quantile_ranks(
            row, {"p50": 0.5, "p90": 0.9, "p98": 0.98}, window_values, 0.015
        )


def test_distinct_counts_are_within_five_percent(spark, crowded_network):
    rows_by_period = defaultdict(list)
    for row in run_reference_query(crowded_network, "valid_deliveries").to_pylist():
        if row["parameter"] is not None:
            day = row["measured_at"].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                rows_by_period[period].append(row)
    for estimate in collect_records(approx_distinct_readings(spark, crowded_network)):
        rows = rows_by_period.pop((estimate["period"], estimate["period_start"]))
        assert estimate["delivered_rows"] == len(rows)
        exact = {
            "readings": {
                (row["sensor_id"], row["measured_at"], row["parameter"]) for row in rows
            },
            "sensors": {row["sensor_id"] for row in rows},
            "stations": {row["location_id"] for row in rows} - {None},
        }
        for name, distinct_keys in exact.items():
            assert estimate[name] == pytest.approx(len(distinct_keys), rel=0.05)
    assert not rows_by_period


def test_duplicate_rows_do_not_change_distinct_counts(spark, crowded_network, tmp_path):
    rows = make_skewed_deliveries()
    for batch in (rows[::-2], rows[::3], rows):
        write_input_file(tmp_path, "raw_measurements", batch)
    assert_tables_equal(
        approx_distinct_readings(spark, str(tmp_path)).drop("delivered_rows"),
        approx_distinct_readings(spark, crowded_network).drop("delivered_rows"),
    )
