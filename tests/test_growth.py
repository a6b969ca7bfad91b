"""Scalability tests that keep data movement proportional to table size."""

import io
import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from plumeline.models import sensor_days
from plumeline.models.marts import hourly_pairs
from plumeline.models.staging import get_latest_packed_deliveries
from plumeline.models.star import open_star
from plumeline.operators import sizing
from plumeline.operators.keyed import estimate_size_bytes
from plumeline.plans import layout
from plumeline.queries import models, reports
from plumeline.sources.inputs import Inputs
from plumeline.streaming.runner import run_stream
from tests.compare import assert_tables_equal, run_reference_query
from tests.rows import time_at, make_delivery, make_df, write_input_file, values


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall("Exchange hashpartitioning.*", plan)
    return [re.findall(r"(\w+)#\d", exchange) for exchange in exchanges]


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each shuffle stage."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return [int(float(count)) for count in counts]


@pytest.fixture(autouse=True)
def every_table_is_bulk(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "BULK_BYTES", 0)


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def test_adjacent_sensor_ids_stay_colocated_with_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(sensor_days, "task_count", lambda df: 32)
    rows = [
        make_delivery(location_id=n, sensor_id=(n << 20) + k)
        for n in range(20)
        for k in range(9)
    ]
    packed_df = get_latest_packed_deliveries(make_df(spark, rows)).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = set(values(packed_df, "location_id", "task"))
    assert (
        len(assignments) == 20
        and len({partition_id for _, partition_id in assignments}) > 1
    )


def test_only_joined_columns_count_against_the_broadcast_limit(
    spark, odd_network, monkeypatch, written_plans
):
    stations_df = models.dim_location(spark, odd_network).drop("coordinates")
    required_bytes = estimate_size_bytes(stations_df) + estimate_size_bytes(
        models.dim_pollutant(spark, odd_network)
    )
    monkeypatch.setattr(layout, "BROADCAST_BYTES", required_bytes)
    models.fct_measurements_strict(spark, odd_network)
    readings_plan = written_plans[-1].split("FileScan")[0]
    assert (
        readings_plan.count("BroadcastHashJoin") == 2
        and "Exchange" not in readings_plan
    )


@pytest.mark.parametrize(
    "query", [models.fct_measurements, models.fct_measurements_strict]
)
def test_facts_shuffle_once_when_stations_exceed_broadcast_limit(
    spark, odd_network, configure, monkeypatch, written_plans, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pollutants_df = models.dim_pollutant(spark, odd_network)
    monkeypatch.setattr(layout, "BROADCAST_BYTES", estimate_size_bytes(pollutants_df))
    assert_tables_equal(
        query(spark, odd_network), run_reference_query(odd_network, query.__name__)
    )
    readings_plan = written_plans[-1].split("FileScan")[0]
    assert get_shuffle_keys(readings_plan) == [["measured_date", "_bucket"]]
    assert "Sort" not in readings_plan


def test_stream_backlog_is_read_in_bounded_partitions(spark, tmp_path):
    for sensor_id in range(100):
        input_dir = write_input_file(
            tmp_path, "raw_measurements", [make_delivery(sensor_id=sensor_id)]
        )
    original_conf = spark.conf.getAll
    partition_ids = []

    def record_partition_ids(batch_df: DataFrame, batch) -> None:
        partition_ids.extend(
            values(batch_df.select(F.spark_partition_id().alias("task")))
        )

    run_stream(
        Inputs(spark, input_dir).stream("raw_measurements"),
        record_partition_ids,
        str(tmp_path / "progress"),
    )
    assert (
        len(partition_ids) == 100 and max(map(partition_ids.count, partition_ids)) <= 16
    )
    assert spark.conf.getAll == original_conf


def test_exceedance_hours_shuffle_one_row_per_sensor_day(spark, tmp_path):
    rows = [
        make_delivery(
            sensor_id=sensor_id,
            measured_at=time_at(half_hour / 2, day),
            value=float(sensor_id * half_hour),
        )
        for sensor_id in (0, 1)
        for day in (0, -30_000)
        for half_hour in range(48)
    ]
    daily_df = reports.true_exceedance_hours(
        spark, write_input_file(tmp_path, "raw_measurements", rows)
    )
    assert count_shuffled_rows(daily_df) == [4]
    count_columns = (
        "hours_with_data",
        "hours_mean_over",
        "hours_any_over",
        "readings_over",
    )
    assert values(daily_df, *count_columns) == [(24, 9, 16, 32)] * 2


def test_daily_mart_packs_input_in_bounded_partitions(spark, tmp_path):
    for sensor_id in range(100):
        input_dir = write_input_file(
            tmp_path, "raw_measurements", [make_delivery(sensor_id=sensor_id)]
        )
    tracker = spark.sparkContext.statusTracker()
    previous_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    assert values(models.agg_city_daily(spark, input_dir), "measurement_count") == [100]
    packing_job_id = min(
        job_id for job_id in tracker.getJobIdsForGroup() if job_id > previous_job_id
    )
    (scan_stage_id,) = tracker.getJobInfo(packing_job_id).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks >= 100 / 16


@pytest.mark.parametrize("report", [hourly_pairs])
def test_hourly_results_match_for_packed_and_unpacked_readings(
    spark, odd_network, report
):
    star = open_star(spark, odd_network)
    expected_df = report(star.readings(), star.locations)
    assert_tables_equal(report(star.packed_readings(), star.locations), expected_df)
