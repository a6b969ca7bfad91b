"""Build the station and parameter dimensions, and enrich and aggregate readings by city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PARAMETERS
from plumeline.functions.clock import utc_date, utc_hours
from plumeline.functions.health import is_pollutant, who_threshold
from plumeline.functions.text import lookup
from plumeline.models.sensor_days import is_packed
from plumeline.operators.keyed import (
    BROADCAST_BYTES,
    first_per_key,
    join_null_safe,
    estimate_size_bytes,
)
from plumeline.operators.sizing import is_bulk, repartition_if_bulk

STATION_ATTRIBUTES = ("location_name", "city", "country_code", "latitude", "longitude")


def location_dimension(staged: DataFrame) -> DataFrame:
    """Build the location dimension with one row per station.

    A station can be renamed, moved or polled under two cities. Keeping its first row in attribute
    sort order is deterministic and ensures that all attributes come from the same reading.
    """
    attributes = staged.select("location_id", *STATION_ATTRIBUTES).filter(
        F.isnotnull("location_id")
    )
    order = [F.asc_nulls_last(name) for name in STATION_ATTRIBUTES]
    stations = first_per_key(attributes.distinct(), ["location_id"], order)
    coordinates = F.expr("string(latitude) || ', ' || string(longitude)")
    return stations.withColumn("coordinates", coordinates)


def pollutant_dimension(staged: DataFrame) -> DataFrame:
    """Return one row per distinct parameter and unit. Unknown parameters count as pollutants."""
    display_name = lookup("parameter", {p.name: p.display_name for p in PARAMETERS})
    category = lookup("parameter", {p.name: p.category for p in PARAMETERS})
    parameter_units = staged.select("parameter", "unit").distinct()
    return parameter_units.withColumns(
        {
            "display_name": F.coalesce(display_name, "parameter"),
            "category": F.coalesce(category, F.lit("Other")),
            "who_threshold": who_threshold(),
            "is_pollutant": F.coalesce(is_pollutant(), F.lit(True)),
        }
    )


def should_broadcast(dimension: DataFrame, df: DataFrame) -> bool:
    """Return whether ``df`` is a bulk input and the dimension fits the broadcast threshold."""
    return is_bulk(df) and estimate_size_bytes(dimension) <= BROADCAST_BYTES


def get_station_cities(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", *CITY)


def with_city(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add city columns from the location dimension, replacing any already in ``df``."""
    station_cities = get_station_cities(locations)
    if should_broadcast(station_cities, df):
        station_cities = F.broadcast(station_cities)
    return join_null_safe(df.drop(*CITY), station_cities, ["location_id"], "left")


def aggregate_by_city(
    readings: DataFrame, locations: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates (sums and counts) grouped by non-null city and ``keys``.

    Readings are pre-aggregated by station, so the join handles only a few rows per station
    regardless of skew. Pre-aggregation barely reduces the row count at hourly grain, so hourly
    totals of bulk inputs are computed in one step after repartitioning by city and date.
    Packed readings are exploded only after that shuffle.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if is_packed(readings):
        return (
            _unpack_by_city_day(readings, locations)
            .groupBy(*CITY, *keys)
            .agg(*agg_exprs)
        )
    if {"measured_date", "measured_hour"} <= set(keys) and is_bulk(readings):
        enriched = with_city(readings, locations).filter(F.isnotnull("city"))
        return (
            repartition_if_bulk(enriched, "city", "measured_date")
            .groupBy(*CITY, *keys)
            .agg(*agg_exprs)
        )
    station_totals = readings.groupBy("location_id", *keys).agg(*agg_exprs)
    enriched = with_city(station_totals, locations).filter(F.isnotnull("city"))
    return enriched.groupBy(*CITY, *keys).agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )


def _unpack_by_city_day(packed_readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode packed readings with a non-null city into one row per value, with its hour.

    Each packed row with a non-null parameter covers a single day.
    """
    daily_key = (*CITY, "parameter", "measured_date")
    time_columns = {
        "measured_date": utc_date("measured_at[0]"),
        "measured_hour": utc_hours("measured_at"),
    }
    enriched = (
        with_city(packed_readings, locations)
        .filter(F.isnotnull("city"))
        .withColumns(time_columns)
    )
    partitioned = repartition_if_bulk(
        enriched.select(*daily_key, "measured_hour", "value"), "city", "measured_date"
    )
    hour_start_sql = (
        "timestamp_seconds((unix_date(measured_date) * 24L + measured_hour) * 3600)"
    )
    return partitioned.select(
        *daily_key, F.inline(F.arrays_zip("measured_hour", "value"))
    ).withColumns(
        {
            "measured_hour": F.expr("int(measured_hour)"),
            "hour_start": F.expr(hour_start_sql),
        }
    )
