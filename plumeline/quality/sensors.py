"""Sensor data quality checks. A series is the readings of one sensor and parameter."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.clock import as_minutes, to_micros, micros_between
from plumeline.functions.numeric import MAD_TO_SIGMA, round_float_noise
from plumeline.models.staging import SERIES_KEY
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.quantiles import with_median
from plumeline.operators.sequences import (
    find_constant_runs,
    fill_calendar,
    get_consecutive_intervals,
)


def detect_outages(readings: DataFrame, missed_steps: int = 3) -> DataFrame:
    """Find gaps over ``missed_steps`` times the series' most common interval (shortest on ties)."""
    gaps = get_consecutive_intervals(readings, SERIES_KEY, "measured_at")
    gaps = gaps.withColumn("gap", micros_between("step_start", "step_end"))
    modal_intervals = (
        gaps.groupBy(*SERIES_KEY, "gap")
        .count()
        .groupBy(*SERIES_KEY)
        .agg(F.min_by("gap", F.struct(-F.col("count"), "gap")).alias("usual"))
    )
    return (
        join_null_safe(gaps, modal_intervals, SERIES_KEY)
        .filter(F.col("gap") > missed_steps * F.col("usual"))
        .select(
            *SERIES_KEY,
            F.col("step_start").alias("gap_start"),
            F.col("step_end").alias("gap_end"),
            as_minutes(F.col("gap")).alias("gap_minutes"),
            as_minutes(F.col("usual")).alias("usual_step_minutes"),
        )
    )


def compute_daily_completeness(readings: DataFrame, min_hours: int = 18) -> DataFrame:
    """Count the hours covered per day over each series' date range, including days with no data."""
    # Track hours in a 24-bit mask to avoid the second aggregation that a distinct count needs.
    hour_bit = F.call_function("shiftleft", F.lit(1), F.col("measured_hour"))
    daily = readings.groupBy(*SERIES_KEY, "measured_date").agg(
        F.count("*").alias("readings"),
        F.bit_count(F.bit_or(hour_bit)).cast("long").alias("hours_covered"),
    )
    hours = F.col("hours_covered")
    return (
        fill_calendar(daily, SERIES_KEY, "measured_date")
        .fillna(0, ["readings", "hours_covered"])
        .withColumns({"completeness": hours / 24, "is_complete": hours >= min_hours})
    )


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = 6, min_span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find runs of identical consecutive values in a series, regardless of gaps in time."""
    return (
        find_constant_runs(readings, SERIES_KEY, "measured_at", ["value"], min_readings)
        .filter(micros_between("run_start", "run_end") >= to_micros(min_span))
        .select(
            *SERIES_KEY,
            "run_start",
            "run_end",
            "value",
            F.col("length").alias("readings"),
            F.col("is_last").alias("is_ongoing"),
        )
    )


def detect_spikes(
    readings: DataFrame, min_readings: int = 12, max_score: float = 6.0
) -> DataFrame:
    """Find outliers per series and day, using a robust z-score based on the median and MAD.

    All windows are partitioned by series and day, so they share a single shuffle.
    """
    day_key = (*SERIES_KEY, "measured_date")
    deviation = F.col("value") - F.col("day_median")
    with_counts = readings.withColumn(
        "n", F.count("*").over(Window.partitionBy(*day_key))
    )
    with_day_median = with_median(
        with_counts.filter(F.col("n") >= min_readings), day_key, "value", "day_median"
    )
    with_day_mad = with_median(
        with_day_median.withColumn("distance", F.abs(deviation)),
        day_key,
        "distance",
        "day_mad",
    )
    return (
        with_day_mad.withColumn(
            "score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("day_mad"))
        )
        .filter(
            (F.abs("score") > max_score)
            & (round_float_noise(F.abs("score")) > max_score)
        )
        .filter(round_float_noise("day_mad") > 0)
        .select(*SERIES_KEY, "measured_at", "value", "day_median", "day_mad", "score")
    )


def detect_mixed_units(readings: DataFrame) -> DataFrame:
    """Report per-unit statistics and extra fact rows for parameters with multiple units."""
    sensor_stats = readings.groupBy("parameter", "unit", "sensor_id").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    unit_stats = sensor_stats.groupBy("parameter", "unit").agg(
        F.sum("n").alias("readings"),
        F.count("*").alias("sensors"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
    )
    parameter_window = Window.partitionBy("parameter")
    reading_count = F.col("readings")
    return (
        unit_stats.select(
            "parameter",
            "unit",
            F.count("*").over(parameter_window).alias("units"),
            "readings",
            "sensors",
            "avg_value",
            (reading_count / F.sum(reading_count).over(parameter_window)).alias(
                "share"
            ),
        )
        .filter(F.col("units") > 1)
        .withColumn("extra_fact_rows", reading_count * (F.col("units") - 1))
    )
