"""Streaming per-city aggregates, updated as late and revised readings arrive.

Each reading is counted once and attributed to the city in its latest delivery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PM25, WHO_THRESHOLDS
from plumeline.functions.clock import hour_start, utc_date
from plumeline.functions.health import is_pollutant, risk_score, who_threshold
from plumeline.functions.numeric import round_half_up, round_float_noise
from plumeline.models.marts import parameter_value
from plumeline.models.staging import prepare_deliveries
from plumeline.plans.merge import KEY_DATE, ReadingsTable
from plumeline.sources.warehouse import Batch, Warehouse
from plumeline.streaming.runner import Live, run_stream


def maintain_city_days(
    raw: DataFrame, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Maintain daily statistics per city and pollutant, including the PM2.5 health risk score."""

    def aggregate_daily(readings_df: DataFrame) -> DataFrame:
        measured_date = F.col(KEY_DATE).alias("measured_date")
        return readings_df.groupBy(KEY_DATE, measured_date, *CITY, "parameter").agg(
            F.count("*").alias("measurement_count"),
            round_half_up(F.avg("value")).alias("avg_value"),
            F.max("value").alias("max_value"),
            F.count_if(F.col("value") > who_threshold()).alias("readings_over"),
            F.when(F.col("parameter") == PM25, risk_score("avg(value)")).alias(
                "risk_score"
            ),
        )

    deliveries_df = prepare_deliveries(raw, CITY).filter(is_pollutant())
    return _maintain_summary(
        "live_city_days", deliveries_df, aggregate_daily, warehouse, live
    )


def maintain_hourly_pairs(
    raw: DataFrame, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Maintain paired hourly temperature and PM2.5 averages, regardless of arrival order."""

    def aggregate_hourly(readings_df: DataFrame) -> DataFrame:
        hour = hour_start("measured_at").alias("hour_start")
        hourly_df = readings_df.groupBy(KEY_DATE, *CITY, hour).agg(
            F.avg(parameter_value("temperature")).alias("temperature"),
            F.avg(parameter_value(PM25)).alias("pm25_value"),
            F.count(parameter_value("temperature")).alias("temperature_readings"),
            F.count(parameter_value(PM25)).alias("pm25_readings"),
        )
        return hourly_df.dropna(subset=["city", "temperature", "pm25_value"])

    deliveries_df = prepare_deliveries(raw, CITY, ["temperature", PM25])
    return _maintain_summary(
        "live_hourly_pairs", deliveries_df, aggregate_hourly, warehouse, live
    )


def maintain_sliding_pm25(
    raw: DataFrame, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Maintain 24-hour PM2.5 averages with a six-hour slide, flagging WHO threshold exceedances."""

    def aggregate_windows(readings_df: DataFrame) -> DataFrame:
        # Pre-aggregate per six hours so only partial aggregates are replicated into four windows.
        six_hourly_df = (
            readings_df.filter(F.isnotnull("city"))
            .groupBy(*CITY, F.window("measured_at", "6 hours").start.alias("quarter"))
            .agg(
                F.count("*").alias("n"),
                F.sum("value").alias("total"),
                F.max("value").alias("peak"),
            )
        )
        windowed_df = six_hourly_df.withColumn(
            "span", F.window("quarter", "24 hours", "6 hours")
        )
        start = F.col("span.start").alias("window_start")
        end = F.col("span.end").alias("window_end")
        mean = F.sum("total") / F.sum("n")
        return windowed_df.groupBy(
            utc_date("span.start").alias(KEY_DATE), *CITY, start, end
        ).agg(
            F.sum("n").alias("readings"),
            mean.alias("avg_pm25"),
            F.max("peak").alias("max_pm25"),
            (round_float_noise(mean) > WHO_THRESHOLDS[PM25]).alias("exceeds"),
        )

    deliveries_df = prepare_deliveries(raw, CITY, [PM25])
    return _maintain_summary(
        "live_sliding_pm25",
        deliveries_df,
        aggregate_windows,
        warehouse,
        live,
        days_ahead=1,
    )


def _maintain_summary(
    table_name: str,
    deliveries_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    live: Live | None,
    days_ahead: int = 0,
) -> DataFrame:
    """Merge each batch into the readings table and recompute the summary for affected dates.

    Each summary row covers readings from its ``KEY_DATE`` through ``days_ahead`` days later.
    """
    readings = ReadingsTable(warehouse, f"{table_name}_readings", deliveries_df.schema)
    summary_table = warehouse.table(table_name, KEY_DATE)
    summary_table.create_if_missing(aggregate(readings.table.read([])).schema)

    def expand_days(days: set[int], direction: int) -> set[int]:
        return {
            day + direction * offset for day in days for offset in range(days_ahead + 1)
        }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        readings.merge(batch_df, batch)
        stale_days = expand_days(readings.table.changed_for(summary_table), -1)
        recomputed_df = aggregate(readings.table.read(expand_days(stale_days, +1)))
        summary_table.overwrite_partitions(
            recomputed_df, stale_days, readings.table.progress()
        )

    run_stream(deliveries_df, process_batch, warehouse.checkpoint(table_name), live)
    return summary_table.read().drop(KEY_DATE)
