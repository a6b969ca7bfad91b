"""Station-level time series and reports.

Readings are first averaged per station and hour, so window partition size is bounded by the time
range rather than by the number of sensors at a station.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from plumeline.catalog import CITY, PARAMETER_NAMES, PM25, WEATHER
from plumeline.functions.clock import HOUR, hour_start, to_micros, period_number
from plumeline.functions.numeric import round_float_noise
from plumeline.models.dimensions import with_city
from plumeline.models.marts import get_ranking_start_date, parameter_value
from plumeline.operators.asof import asof_join
from plumeline.operators.keyed import join_null_safe, top_n_per_key
from plumeline.operators.lineage import materialize


def pivot_hourly_readings(readings: DataFrame) -> DataFrame:
    """Pivot to one row per station and hour, with a mean column for each monitored parameter."""
    return _group_by_station_hour(
        readings.filter(F.col("parameter").isin(*PARAMETER_NAMES))
    ).agg(
        F.count("*").alias("readings"),
        *(
            F.avg(parameter_value(name)).alias(f"avg_{name}")
            for name in PARAMETER_NAMES
        ),
    )


def interpolate_short_gaps(pm25: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Return hourly PM2.5 per station, with short gaps linearly interpolated and flagged."""
    hour = period_number("hour_start", HOUR)
    station_window = Window.partitionBy("location_id").orderBy("hour_start")
    observed = (
        _group_by_station_hour(pm25)
        .agg(F.avg("value").alias("level"), F.count("*").alias("readings"))
        .withColumn("span", F.lead(hour).over(station_window) - hour)
        .withColumn("rise", F.lead("level").over(station_window) - F.col("level"))
    )
    span = F.col("span")
    step = F.col("step")
    level = F.col("level")
    hours_to_fill = F.when(span - 1 <= max_missing_hours, span - 1).otherwise(0)
    return observed.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "location_id",
        F.timestamp_micros((hour + step) * to_micros(HOUR)).alias("hour_start"),
        F.when(step == 0, level)
        .otherwise(level + F.col("rise") * step / span)
        .alias("pm25"),
        F.when(step == 0, F.col("readings")).otherwise(0).alias("readings"),
        (step > 0).alias("is_filled"),
    )


def compute_rolling_means(readings: DataFrame) -> DataFrame:
    """Compute 24-hour and 8-hour rolling means, requiring data for at least 75% of the hours."""
    series_window = Window.partitionBy("location_id", "parameter").orderBy("hour")

    def rolling_count(hours: int) -> Column:
        return F.count("*").over(series_window.rangeBetween(1 - hours, 0))

    def rolling_mean(hours: int) -> Column:
        mean = F.avg("hourly_mean").over(series_window.rangeBetween(1 - hours, 0))
        return F.when(rolling_count(hours) >= 0.75 * hours, mean)

    return (
        _group_by_station_hour(readings, "parameter")
        .agg(F.avg("value").alias("hourly_mean"))
        .withColumn("hour", period_number("hour_start", HOUR))
        .withColumns(
            {
                "hours_24h": rolling_count(24),
                "mean_24h": rolling_mean(24),
                "mean_8h": rolling_mean(8),
            }
        )
        .drop("hour")
    )


def with_last_weather(
    readings: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each PM2.5 reading to its station's most recent temperature and humidity."""
    pm25 = readings.filter(F.col("parameter") == PM25).select(
        "sensor_id", "measured_at", "location_id", F.col("value").alias("pm25")
    )
    weather = (
        readings.filter(F.col("parameter").isin(*WEATHER) & F.isnotnull("location_id"))
        .groupBy("location_id", "measured_at")
        .agg(*(F.avg(parameter_value(name)).alias(name) for name in WEATHER))
    )
    return asof_join(pm25, weather, ["location_id"], "measured_at", WEATHER, max_age)


def find_hotspots(
    pm25: DataFrame,
    locations: DataFrame,
    as_of: date | None = None,
    top_n: int = 3,
    min_readings: int = 24,
) -> DataFrame:
    """Find each city's most polluted stations in the ranking period and compare to its mean."""
    station_stats = (
        pm25.filter(F.col("measured_date") >= get_ranking_start_date(as_of))
        .groupBy("location_id")
        .agg(F.count("*").alias("readings"), F.sum("value").alias("total"))
        .withColumn("avg_pm25", F.col("total") / F.col("readings"))
    )
    city_stations = materialize(
        with_city(station_stats, locations).filter(F.isnotnull("city"))
    )
    city_means = city_stations.groupBy(*CITY).agg(
        (F.sum("total") / F.sum("readings")).alias("city_avg_pm25")
    )
    hotspots = top_n_per_key(
        city_stations.filter(F.col("readings") >= min_readings),
        CITY,
        [round_float_noise("avg_pm25").desc(), "location_id"],
        top_n,
        "hotspot_rank",
    )
    return join_null_safe(hotspots, city_means, CITY).select(
        *CITY,
        "hotspot_rank",
        "location_id",
        "readings",
        "avg_pm25",
        "city_avg_pm25",
        F.try_divide("avg_pm25", "city_avg_pm25").alias("city_ratio"),
    )


def _group_by_station_hour(readings: DataFrame, *extra_keys: str) -> GroupedData:
    station_readings = readings.filter(F.isnotnull("location_id"))
    return station_readings.groupBy(
        "location_id", *extra_keys, hour_start("measured_at").alias("hour_start")
    )
