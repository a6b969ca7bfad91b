"""Tests for the physical plan properties that determine whether jobs scale."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from plumeline.models.star import open_star
from plumeline.queries import audits, ingestion, models, reports
from tests.rows import time_at, make_delivery, write_input_file


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_readings_and_both_dimensions_share_one_filtered_scan(
    spark, small_network, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(open_star(spark, small_network).daily())
    assert plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(value,0.0)" in plan.split("PushedFilters")[1]


def test_deliveries_are_partially_deduplicated_before_shuffle(spark, small_network):
    plan = get_final_plan(open_star(spark, small_network).staged)
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_sensor_audits_prune_station_columns(spark, small_network):
    scan = get_final_plan(audits.stuck_sensor_runs(spark, small_network)).split(
        "FileScan"
    )[1]
    assert "value" in scan and "location_name" not in scan and "city" not in scan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.city_sensor_coverage,
        reports.station_neighbour_check,
        reports.pm25_grid_surface,
        reports.pm25_with_last_weather,
        reports.ranking_history,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_network, query
):
    plan = get_final_plan(query(spark, small_network))
    for operator in ("CartesianProduct", "NestedLoop", "SinglePartition", "Python"):
        assert operator not in plan


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    rows = (
        make_delivery(
            location_id=n if n % 10 == 0 else 1,
            sensor_id=n,
            measured_at=time_at(n % 24),
        )
        for n in range(10_000)
    )
    plan = get_final_plan(
        open_star(spark, write_input_file(tmp_path, "raw_measurements", rows)).facts
    )
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and all("skew=true" in join for join in joins)


@pytest.mark.parametrize(
    "query", [models.fct_measurements, models.fct_measurements_strict]
)
def test_facts_are_written_without_shuffling_the_readings(
    spark, small_network, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        query(spark, small_network)
    readings_plan = get_final_plan(mock_write.call_args.args[0]._df).split(
        "BroadcastQueryStage"
    )[0]
    assert (
        readings_plan.count("BroadcastHashJoin") == 2
        and "Exchange" not in readings_plan
    )
