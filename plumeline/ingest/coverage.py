"""Selection of the stations and sensors to poll for each city, and the resulting coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import (
    CITY,
    PARAMETER_NAMES,
    PM25,
    POLL_RADIUS_KM,
    STATIONS_PER_CITY,
)
from plumeline.functions.geo import is_valid_position
from plumeline.operators.keyed import top_n_per_key
from plumeline.operators.spatial import POSITION_COLUMNS, join_within_radius


def get_valid_city_centres(cities: DataFrame) -> DataFrame:
    """Return the cities whose centre has valid coordinates."""
    return cities.withColumnRenamed("country", "country_code").filter(
        is_valid_position(*POSITION_COLUMNS)
    )


def get_valid_station_positions(stations: DataFrame) -> DataFrame:
    """Return the registered stations that have valid coordinates."""
    return stations.select(
        "location_id",
        F.col("name").alias("location_name"),
        F.col("coordinates.latitude").alias("lat"),
        F.col("coordinates.longitude").alias("lon"),
    ).filter(is_valid_position(*POSITION_COLUMNS))


def is_monitored_parameter() -> Column:
    """Check whether a sensor's parameter is monitored. The name must match exactly."""
    return F.coalesce(F.col("parameter.name").isin(*PARAMETER_NAMES), F.lit(False))


def find_nearest_stations(
    cities: DataFrame,
    stations: DataFrame,
    radius_km: float = POLL_RADIUS_KM,
    limit: int = STATIONS_PER_CITY,
) -> DataFrame:
    """Return the nearest stations in range of each city centre, breaking ties by lowest id."""
    # Prune co-located stations before the join: only the lowest ids can reach any city's top N.
    eligible = top_n_per_key(
        get_valid_station_positions(stations),
        POSITION_COLUMNS,
        ["location_id"],
        limit,
        "_on_spot",
    )
    in_range = join_within_radius(
        get_valid_city_centres(cities), eligible, radius_km
    ).select(
        *CITY,
        "location_id",
        "location_name",
        F.col("other_lat").alias("latitude"),
        F.col("other_lon").alias("longitude"),
        "distance_km",
    )
    return top_n_per_key(
        in_range, CITY, ["distance_km", "location_id"], limit, "station_rank"
    )


def select_polled_sensors(
    cities: DataFrame, stations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return the sensors for monitored parameters at each city's nearest stations."""
    monitored_sensors = sensors.filter(is_monitored_parameter()).select(
        "sensor_id",
        "location_id",
        F.col("parameter.name").alias("parameter"),
        F.col("parameter.units").alias("unit"),
    )
    nearest_stations = find_nearest_stations(cities, stations).drop(
        "distance_km", "station_rank"
    )
    return nearest_stations.join(monitored_sensors, "location_id")


def compute_sensor_coverage(
    cities: DataFrame, stations: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Count each city's in-range and polled stations, and its allowed and excluded sensors."""
    position_counts = (
        get_valid_station_positions(stations).groupBy(*POSITION_COLUMNS).count()
    )
    in_range_counts = (
        join_within_radius(
            get_valid_city_centres(cities), position_counts, POLL_RADIUS_KM
        )
        .groupBy(*CITY)
        .agg(F.sum("count").alias("stations_in_reach"))
    )
    station_stats = sensors.groupBy("location_id").agg(
        F.count_if(is_monitored_parameter()).alias("allowed"),
        F.count_if(~is_monitored_parameter()).alias("refused"),
        F.collect_set(F.when(is_monitored_parameter(), F.col("parameter.name"))).alias(
            "names"
        ),
    )
    # The collected list is bounded: at most 10 stations per city, with 14 parameter names each.
    parameter_names = F.array_distinct(F.flatten(F.collect_list("names")))
    polled_stats = (
        find_nearest_stations(cities, stations)
        .join(station_stats, "location_id", "left")
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("stations_polled"),
            F.sum("allowed").alias("sensors_allowed"),
            F.sum("refused").alias("sensors_refused"),
            F.size(parameter_names).cast("long").alias("parameters"),
            F.array_contains(parameter_names, PM25).alias("has_pm25"),
        )
    )
    all_cities = cities.select("city", F.col("country").alias("country_code"))
    coverage = all_cities.join(in_range_counts, list(CITY), "left").join(
        polled_stats, list(CITY), "left"
    )
    return coverage.fillna(0).fillna(False)
