"""Test packed sensor-day deduplication against sort-based, row-level deduplication."""

import math
import random

import pytest
from pyspark.sql import functions as F

from plumeline.models import sensor_days
from plumeline.models.sensor_days import pack_within_partitions, unpack_deliveries
from plumeline.models.staging import (
    DETAIL_COLUMNS,
    get_latest_packed_deliveries,
    deduplication_order,
    staging_key,
)
from plumeline.operators import sizing
from plumeline.operators.keyed import first_per_key
from tests.compare import assert_tables_equal
from tests.rows import time_at, make_delivery, make_df, values

# Low-cardinality synthetic values, so that ties reach the last tie-breaker column.
CHOICES = {
    "sensor_id": [1, -(2**62)],
    "measured_at": [time_at(23.5), time_at(24), time_at(days=-30_000)],
    "parameter": ["pm25", "", None],
    "ingested_at": [time_at(30), None],
    "value": [0.0, 2.5],
    "location_id": [1, None],
    "city": ["￿", "\U0001f332", None],
    "latitude": [1.0, math.nan, None],
    "unit": ["ppb", "ppm", None],
}


@pytest.mark.parametrize("count", [0, 30, 600])
def test_packed_deduplication_is_independent_of_batch_boundaries(
    spark, configure, monkeypatch, count
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(sensor_days, "_CHUNK_ROWS", 20)
    random_choice = random.Random(count).choice
    rows = [
        make_delivery(
            **{column: random_choice(options) for column, options in CHOICES.items()}
        )
        for _ in range(count)
    ]
    raw_df = make_df(spark, rows)
    expected_df = first_per_key(
        raw_df, staging_key(), deduplication_order(raw_df.columns)
    )
    assert_tables_equal(
        unpack_deliveries(get_latest_packed_deliveries(raw_df)).select(*raw_df.columns),
        expected_df,
    )


def test_sensor_day_is_packed_into_one_deduplicated_row_before_shuffle(spark):
    rows = [
        make_delivery(measured_at=time_at(n % 24), ingested_at=time_at(30 + n // 24))
        for n in range(120)
    ]
    packed_df = pack_within_partitions(make_df(spark, rows).coalesce(1), DETAIL_COLUMNS)
    assert values(packed_df.select(F.size("value").alias("readings"))) == [24]


def test_overlapping_tuning_contexts_restore_spark_conf(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BULK_BYTES", 0)
    original_conf = spark.conf.getAll
    first_context, second_context = (
        sizing.tune_for_input(spark.range(9)) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
