"""Polling audits of the raw table: duplicates, delays, revisions, rejects and station changes."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from plumeline.catalog import CITY, LOOKBACK
from plumeline.functions.clock import as_minutes, is_within, micros_between, utc_date
from plumeline.models.staging import (
    READING_KEY,
    prepare_deliveries,
    normalize_parameter,
    rejection_reason,
    staging_key,
    valid_deliveries,
)
from plumeline.operators.keyed import first_per_key, join_null_safe
from plumeline.operators.lineage import materialize
from plumeline.operators.quantiles import exact_quantiles
from plumeline.operators.sequences import find_constant_runs
from plumeline.operators.sizing import repartition_if_bulk
from plumeline.schemas import RAW


def compute_poll_yield(raw: DataFrame) -> DataFrame:
    """Count each poll's delivered readings, new readings and those outside the lookback window."""
    deliveries = prepare_deliveries(raw, ["city"]).filter(F.isnotnull("ingested_at"))
    outside_lookback = ~is_within("measured_at", LOOKBACK, "ingested_at")
    volume = (
        deliveries.groupBy("ingested_at", *READING_KEY)
        .count()
        .groupBy("ingested_at")
        .agg(
            F.sum("count").alias("delivered_rows"),
            F.count("*").alias("readings"),
            F.count_if(outside_lookback).alias("outside_lookback"),
        )
    )
    city_counts = deliveries.groupBy("ingested_at").agg(
        F.count_distinct("city").alias("cities")
    )
    new_counts = (
        deliveries.groupBy(*READING_KEY)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .groupBy("ingested_at")
        .agg(F.count("*").alias("new_readings"))
    )
    polls = reduce(
        lambda acc, df: acc.join(df, "ingested_at", "left"),
        (volume, city_counts, new_counts),
    )
    return polls.fillna(0).select(
        "ingested_at",
        "delivered_rows",
        "cities",
        "readings",
        "new_readings",
        "outside_lookback",
    )


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Summarize the delay in minutes from measurement to first delivery, per polled city."""
    delay = F.col("delay")
    delays = materialize(
        prepare_deliveries(raw, CITY)
        .filter(F.isnotnull("city") & F.isnotnull("ingested_at"))
        .groupBy(*CITY, *READING_KEY)
        .agg(
            as_minutes(micros_between("measured_at", F.min("ingested_at"))).alias(
                "delay"
            )
        )
        .select(*CITY, delay)
    )
    quantiles = exact_quantiles(
        delays, CITY, "delay", {"median_minutes": 0.5, "p95_minutes": 0.95}
    )
    tail_stats = delays.groupBy(*CITY).agg(
        F.max(delay).alias("max_minutes"),
        F.count_if(delay > LOOKBACK / timedelta(minutes=1)).alias("late_readings"),
        F.count_if(delay < 0).alias("early_readings"),
    )
    return join_null_safe(
        quantiles.withColumnRenamed("n", "readings"), tail_stats, CITY
    )


def find_revised_readings(raw: DataFrame) -> DataFrame:
    """Return readings whose value changed between polls, with their first and final values.

    Deliveries are aggregated per poll first, so a reading's window holds at most one row per poll.
    """
    polls = (
        prepare_deliveries(raw)
        .filter(F.isnotnull("ingested_at"))
        .groupBy(*READING_KEY, "ingested_at")
        .agg(F.max("value").alias("value"))
    )
    prev_value = F.lag("value").over(
        Window.partitionBy(*READING_KEY).orderBy("ingested_at")
    )
    return (
        polls.withColumn(
            "revised_at", F.when(F.col("value") != prev_value, F.col("ingested_at"))
        )
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("polls"),
            F.count("revised_at").alias("revisions"),
            F.min_by("value", "ingested_at").alias("first_value"),
            F.max_by("value", "ingested_at").alias("final_value"),
            F.max("revised_at").alias("last_revised_at"),
        )
        .filter(F.col("revisions") > 0)
    )


def compact(raw: DataFrame) -> DataFrame:
    """Deduplicate deliveries that differ only in ``ingested_at``.

    Staging the result, with ``last_ingested_at`` as ``ingested_at``, gives the same readings.
    """
    with_day = raw.withColumn("day", utc_date("measured_at"))
    partitioned = repartition_if_bulk(with_day, "location_id", "sensor_id", "day")
    compacted = partitioned.groupBy(
        "day", *(name for name in RAW.names if name != "ingested_at")
    ).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("*").alias("deliveries"),
    )
    return compacted.drop("day")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail staging validation, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", rejection_reason()).filter(F.isnotnull("reason"))


def count_row_outcomes(raw: DataFrame) -> DataFrame:
    """Count raw rows per ingestion date, parameter and outcome: kept, superseded or reject reason.

    The kept row always belongs to the reading's latest poll, so the maximum ``ingested_at`` per
    reading gives its date without a sort.
    """
    group_key = (utc_date("ingested_at").alias("ingested_date"), "parameter")
    outcome = F.coalesce(rejection_reason(), F.lit("superseded")).alias("outcome")
    delivered_counts = (
        raw.withColumn("parameter", normalize_parameter())
        .groupBy(*group_key, outcome)
        .count()
    )
    kept_counts = (
        valid_deliveries(raw)
        .groupBy(*staging_key()[:2], "parameter")
        .agg(F.max("ingested_at").alias("ingested_at"))
        .groupBy(*group_key)
        .count()
    )
    deltas = F.create_map(F.lit("kept"), "count", F.lit("superseded"), -F.col("count"))
    adjustments = kept_counts.select(
        "ingested_date", "parameter", F.explode(deltas).alias("outcome", "count")
    )
    return (
        delivered_counts.unionByName(adjustments)
        .groupBy("ingested_date", "parameter", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column and ingestion date, in one scan."""
    # Unpivot into one value column per data type: casting numbers and timestamps to strings costs
    # more than the rest of the job.
    column_by_type = {
        field.dataType: f"as_{field.dataType.typeName()}" for field in raw.schema
    }

    def to_struct(field: StructField) -> Column:
        values = (
            (
                F.col(field.name)
                if dtype == field.dataType
                else F.lit(None).cast(dtype)
            ).alias(name)
            for dtype, name in column_by_type.items()
        )
        is_null = F.isnull(field.name).alias("is_null")
        return F.struct(F.lit(field.name).alias("column_name"), is_null, *values)

    unpivoted = raw.select(
        utc_date("ingested_at").alias("ingested_date"),
        F.inline(F.array(*map(to_struct, raw.schema))),
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("ingested_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )


def build_station_history(raw: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each station's name and position."""
    poll_key = ("location_id", "ingested_at")
    attributes = ("location_name", "latitude", "longitude")
    observations = raw.select(*poll_key, *attributes).dropna(subset=poll_key).distinct()
    snapshots = first_per_key(
        observations, poll_key, [F.asc_nulls_last(name) for name in attributes]
    )
    station_window = Window.partitionBy("location_id").orderBy("run_start")
    return find_constant_runs(
        snapshots, ["location_id"], "ingested_at", attributes
    ).select(
        "location_id",
        F.row_number().over(station_window).alias("version_no"),
        *attributes,
        F.col("run_start").alias("valid_from"),
        F.lead("run_start").over(station_window).alias("valid_to"),
        F.col("length").alias("polls"),
        F.col("is_last").alias("is_current"),
    )
