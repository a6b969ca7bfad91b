"""Datasets for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PM25, WHO_THRESHOLDS
from plumeline.functions.clock import midnight, today, week_start
from plumeline.functions.geo import is_valid_position
from plumeline.functions.health import risk_score
from plumeline.functions.numeric import round_half_up
from plumeline.operators.keyed import first_per_key
from plumeline.operators.sequences import calendar_window


def rank_most_polluted_cities(city_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities from ``summarize_city_pm25``. Ties can produce extra rows.

    Spark applies the limit within each task first, so few rows reach the global ranking.
    """
    rank = F.rank().over(Window.orderBy(F.desc("avg_pm25_30d"))).alias("pollution_rank")
    metric_columns = (
        "avg_pm25_30d",
        "max_pm25_30d",
        "current_risk_label",
        "days_with_data",
    )
    return city_summary.select(rank, *CITY, *metric_columns).filter(
        F.col("pollution_rank") <= top_n
    )


def compute_weekly_trend(moving_averages: DataFrame) -> DataFrame:
    """Compute weekly PM2.5 levels and trends per city from the moving average mart."""
    weekly = (
        moving_averages.filter(F.isnotnull("city"))
        .groupBy(*CITY, week_start("measured_date").alias("week_start"))
        .agg(
            F.count("*").alias("days"),
            round_half_up(F.avg("avg_value")).alias("avg_pm25"),
            F.max("avg_value").alias("peak_pm25"),
            F.count_if(F.col("trend") == "Worsening").alias("worsening_days"),
            F.count_if(F.col("trend") == "Improving").alias("improving_days"),
        )
    )
    prev_week_avg = F.max("avg_pm25").over(calendar_window(CITY, "week_start", -7, -7))
    return weekly.withColumn(
        "week_change", round_half_up(F.col("avg_pm25") - prev_week_avg)
    )


def compute_latest_kpis(
    moving_averages: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare each city's latest 7-day mean up to ``as_of`` to the WHO threshold and prior week."""
    as_of = as_of or today()
    avg_7d = F.col("moving_avg_7d")
    prev_week_avg = F.max(avg_7d).over(calendar_window(CITY, "measured_date", -7, -7))
    history = moving_averages.filter(
        F.isnotnull("city") & (F.col("measured_date") <= as_of)
    )
    with_change = history.withColumn("change_7d", round_half_up(avg_7d - prev_week_avg))
    return first_per_key(with_change, CITY, [F.desc("measured_date")]).select(
        *CITY,
        "measured_date",
        F.datediff(F.lit(as_of), "measured_date").alias("age_days"),
        "avg_value",
        avg_7d,
        "risk_label",
        "trend",
        round_half_up(avg_7d / WHO_THRESHOLDS[PM25]).alias("who_ratio_7d"),
        "change_7d",
    )


def build_station_map(
    pm25: DataFrame, locations: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return stations with valid coordinates and their latest PM2.5 up to ``as_of`` 00:00 UTC."""
    station_readings = (
        pm25.filter(F.col("measured_at") <= midnight(as_of or today()))
        .groupBy("location_id", "measured_at")
        .agg(F.avg("value").alias("pm25"), F.count("*").alias("sensors"))
    )
    latest = station_readings.groupBy("location_id").agg(
        *(
            F.max_by(name, "measured_at").alias(name)
            for name in ("measured_at", "pm25", "sensors")
        )
    )
    return (
        locations.filter(is_valid_position("latitude", "longitude"))
        .select("location_id", "location_name", "city", "latitude", "longitude")
        .join(latest, "location_id", "left")
        .fillna(0, ["sensors"])
        .withColumn("risk_score", risk_score("pm25"))
    )
