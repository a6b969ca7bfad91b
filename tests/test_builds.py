"""Tests for full builds, data quality checks and incremental loads."""

from datetime import date
from unittest.mock import patch

import pytest
from plumeline.plans import layout
from plumeline.plans.build import build_models, check_models
from plumeline.queries import audits, models
from plumeline.sources.inputs import Inputs
from tests.compare import assert_tables_equal, run_reference_query
from tests.rows import time_at, make_delivery, make_df, values
from tests.stops import run_with_failures


def test_fact_table_matches_reference_when_dimensions_are_too_large_to_broadcast(
    spark, odd_network, warehouse, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 1000)
    raw_df = Inputs(spark, odd_network).read("raw_measurements")
    with patch("pyspark.sql.functions.broadcast") as mock_broadcast:
        build_models(raw_df, warehouse, select=["fct_measurements"])
    mock_broadcast.assert_not_called()
    assert_tables_equal(
        warehouse.read("fct_measurements"),
        run_reference_query(odd_network, "fct_measurements"),
    )


def test_builds_only_selected_models_and_their_dependencies(spark, warehouse):
    raw_df = make_df(spark, [make_delivery()])
    build_models(raw_df, warehouse, select=["dim_location"])
    assert warehouse.table_names() == ["dim_location", "stg_measurements"]
    with pytest.raises(ValueError, match="dim_weather"):
        build_models(raw_df, warehouse, select=["dim_weather"])


def test_materializes_daily_percentiles(spark, warehouse):
    raw_df = make_df(
        spark, [make_delivery(sensor_id=n, value=n * 10.0) for n in range(3)]
    )
    build_models(raw_df, warehouse, select=["daily_percentiles"])
    assert values(warehouse.read("daily_percentiles"), "median_value", "p95_value") == [
        (10, 19)
    ]


def test_data_tests_store_failing_rows(spark, warehouse):
    rows = [
        make_delivery(),
        make_delivery(sensor_id=2, location_id=None, parameter="ufp"),
    ]
    build_models(make_df(spark, rows), warehouse)
    assert values(check_models(warehouse).filter("NOT passed"), "test_name") == [
        "daily_city_not_null",
        "fct_location_known",
        "pollutant_category_accepted",
    ]
    assert values(warehouse.read("test_failures/fct_location_known"), "sensor_id") == [
        2
    ]


def test_quarantines_rejected_rows_but_not_superseded_rows(
    spark, odd_network, warehouse
):
    audit_df = audits.raw_reject_audit(spark, odd_network, warehouse.path)
    rejected_df = (
        audit_df.filter("outcome NOT IN ('kept', 'superseded')")
        .groupBy("outcome")
        .sum()
    )
    quarantined_df = warehouse.read("raw_quarantine").groupBy("reason").count()
    assert dict(quarantined_df.collect()) == dict(rejected_df.collect())


def test_incremental_refresh_resumes_after_failures(spark, odd_network, warehouse):
    def refresh():
        cutoffs = [date(2025, 2, 12), date(2025, 2, 16)]
        return models.incremental_daily_refresh(
            spark, odd_network, warehouse.path, cutoffs
        )

    assert_tables_equal(
        run_with_failures(refresh), run_reference_query(odd_network, "agg_city_daily")
    )
    assert_tables_equal(refresh(), run_reference_query(odd_network, "agg_city_daily"))
